"""Skew handling tests: hot keys use a separate code path that produces the same results."""

import pytest
from pyspark.sql import functions as F

from coplay.models.categories import predict_categories_by_vote
from coplay.models.features import with_history_counts
from coplay.operators.skew import per_key
from coplay.queries import QUERIES
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plans import recorded_plans
from tests.tables import make_df


def get_key_distribution(df):
    """Map each key to its hot flag, row count and partition count under `per_key`."""

    def tag_rows(subset, hot):
        return subset.withColumns({"hot": F.lit(hot), "task": F.spark_partition_id()})

    groups = per_key(df, ["key"], tag_rows).groupBy("key", "hot")
    return {
        row[0]: row[1:]
        for row in groups.agg(F.count("*"), F.count_distinct("task")).collect()
    }


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_stays_distributed_across_partitions(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 100)
    stats = get_key_distribution(
        spark.range(300_000, numPartitions=6).select(key.alias("key"))
    )
    assert stats.pop(hot_key) == (True, 100_000, 6)
    assert stats == dict.fromkeys(range(100), (False, 2000, 1))


def test_uniform_distribution_has_no_hot_keys(spark):
    df = spark.range(1000, numPartitions=6).select((F.col("id") % 10).alias("key"))
    assert get_key_distribution(df) == dict.fromkeys(range(10), (False, 100, 1))
    assert get_key_distribution(df.limit(0)) == {}


def test_history_counts_for_shared_id_span_multiple_partitions(spark, many_slices):
    rows = [
        ("shared", f"app{app}", day, app < day)
        for app in range(200)
        for day in (1, 2, 3)
    ]
    examples = make_df(spark, rows, "aid string, pkg string, dt int, label boolean")
    features = with_history_counts(examples, F.col("dt") < 3)
    result = features.select(
        "dt", "user_cases", "user_hits", F.spark_partition_id()
    ).collect()
    assert {row[:3] for row in result} == {(1, 200, 2), (2, 200, 1), (3, 400, 3)}
    assert len(result) == len(rows) and len({row[3] for row in result}) > 4


def test_shared_id_category_vote_is_tiled_and_counted_once(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr("coplay.models.categories.TILE_ROWS", 4)
    labels = [(f"known{i}", f"gp{min(i, 10)}") for i in range(12)]
    targets = [f"new{i}" for i in range(30)]
    used = [("shared", app) for app in [*dict(labels), *targets]] + [
        ("u", "known3"),
        ("u", "new0"),
    ]
    with recorded_plans(spark) as plans:
        predicted = predict_categories_by_vote(
            make_df(spark, used, "aid string, pkgname string"),
            make_df(spark, labels, "pkgname string, gp string"),
            make_df(spark, zip(targets), "pkgname string"),
        ).collect()
    assert_same_rows(
        predicted, [(app, "gp3" if app == "new0" else "gp10") for app in targets]
    )
    assert "hashpartitioning(tile" in plans[-1]


@pytest.mark.parametrize(
    "name",
    [
        "coinstall_neighbors",
        "game_popularity",
        "input_quality_profile",
        "install_click_attribution",
        "offer_frequency_response",
        "offer_user_funnel",
        "stream_click_show_match",
        "stream_play_sessions",
        "user_game_recommendations",
    ],
)
def test_hot_key_path_matches_sql(spark, awkward, many_slices, name):
    assert_matches_sql(QUERIES[name](spark, awkward), QUERIES[name], awkward)


@pytest.mark.parametrize(
    "name",
    ["abnormal_device_scores", "click_model", "conversion_model", "lookalike_audience"],
)
def test_hot_key_path_preserves_model_output(spark, awkward, monkeypatch, name):
    expected = sorted(QUERIES[name](spark, awkward).collect())
    monkeypatch.setattr("coplay.operators.skew.HOT_ROWS", 5)
    result = sorted(QUERIES[name](spark, awkward).collect())
    assert [tuple(row) for row in result] == [
        pytest.approx(tuple(row)) for row in expected
    ]
