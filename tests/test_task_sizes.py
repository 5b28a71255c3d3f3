"""Test that sort and fan-out stages use more tasks as data grows, without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from coplay.models.recommendations import PreferenceModel
from coplay.operators.baskets import Baskets
from coplay.operators.sessions import with_session_start
from coplay.operators.skew import make_list_joiner, per_key
from coplay.operators.timeline import USER_AND_APP, with_last_click, with_last_show
from coplay.queries import QUERIES
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.plans import recorded_plans

ROWS, MADE_ROWS = 50, 500


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("coplay.operators.tasks.TASK_ROWS", ROWS)
    monkeypatch.setattr("coplay.operators.tasks.TASK_MADE_ROWS", MADE_ROWS)
    monkeypatch.setattr("coplay.operators.skew.SHARE_ITEMS", MADE_ROWS // 4)


@pytest.fixture
def small_slices(small_tasks, monkeypatch):
    monkeypatch.setattr("coplay.operators.skew.HOT_ROWS", 5)


def max_shuffle_partitions(key, plans):
    """Return the largest partition count among shuffles on ``key`` that AQE cannot coalesce."""
    shuffle_pattern = rf"hashpartitioning\({key}#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    return max(map(int, re.findall(shuffle_pattern, "\n".join(plans))), default=1)


def check_query_and_count_tasks(spark, folder, name, key):
    """Check a query against its reference SQL and return its max shuffle partitions for ``key``."""
    with recorded_plans(spark) as plans:
        assert_matches_sql(QUERIES[name](spark, folder), QUERIES[name], folder)
    return max_shuffle_partitions(key, plans)


def count_sql_rows(folder, from_clause):
    [(count,)] = sql_rows(folder, f"SELECT count(*) FROM {from_clause}")
    return count


def max_partition_rows(df):
    return max(
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_list_join_spreads_hot_key_across_tasks(spark, configure, small_tasks):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(2000).selectExpr(
        "id AS user", "if(id % 2 = 0, 0, id % 100) AS game"
    )
    lists = materialize(
        spark.range(99).selectExpr("id AS game", "array(id) AS items"), "lists"
    )
    join_lists = make_list_joiner(skewed_df, lists, "game", 5)
    joined = per_key(skewed_df, ["user"], lambda df, _hot: join_lists(df), fan_out=5)
    expected = [(user, [game]) for user, game in skewed_df.collect() if game < 99]
    assert_same_rows(joined.select("user", "items"), expected)
    assert max_partition_rows(joined) < 500


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_candidate_scoring_uses_enough_tasks(
    spark, awkward, configure, small_tasks, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    num_plays = count_sql_rows(
        awkward, "game_rows WHERE aid NOT NULL AND pkgname NOT NULL"
    )
    num_tasks = check_query_and_count_tasks(
        spark, awkward, "user_game_recommendations", "aid"
    )
    assert num_tasks >= 20 * num_plays / MADE_ROWS > 1


def test_preference_scoring_uses_enough_tasks(spark, awkward, monkeypatch):
    baskets = Baskets.of_runs(Inputs(spark, awkward).runs)
    model = PreferenceModel.fit(baskets, tastes=4, list_length=60)
    expected = model.recommend(baskets, 10).collect()
    monkeypatch.setattr("coplay.operators.tasks.TASK_MADE_ROWS", 2 * MADE_ROWS)
    with recorded_plans(spark) as plans:
        assert_same_rows(model.recommend(baskets, 10), expected)
    assert max_shuffle_partitions("aid", plans) >= len(expected) / (2 * MADE_ROWS) > 1
    assert plans[-1].count("hashpartitioning(taste") == 0


def count_timestamped_shows(folder):
    not_null_filter = "aid NOT NULL AND ts NOT NULL"
    return count_sql_rows(
        folder, f"ad_shows WHERE {not_null_filter} AND pkg IN (SELECT pkg FROM offers)"
    )


def test_frequency_response_uses_enough_tasks(spark, awkward, small_tasks):
    num_tasks = check_query_and_count_tasks(
        spark, awkward, "offer_frequency_response", "aid"
    )
    assert num_tasks >= count_timestamped_shows(awkward) / ROWS > 1


@pytest.mark.parametrize(
    "name", ["scored_game_pairs", "game_follow_ups", "top_game_neighbors"]
)
def test_pair_generation_uses_enough_tasks(spark, awkward, small_tasks, name):
    num_tasks = check_query_and_count_tasks(spark, awkward, name, "user")
    assert num_tasks >= count_sql_rows(awkward, "run_pairs") / MADE_ROWS > 1


def test_funnel_uses_enough_tasks(spark, awkward, small_tasks):
    num_tasks = check_query_and_count_tasks(spark, awkward, "offer_user_funnel", "aid")
    assert num_tasks >= count_timestamped_shows(awkward) / ROWS > 1


def test_sessionization_uses_enough_tasks(spark, awkward, small_tasks):
    num_tasks = check_query_and_count_tasks(
        spark, awkward, "stream_play_sessions", "aid"
    )
    assert (
        num_tasks
        >= count_sql_rows(awkward, "game_rows WHERE aid NOT NULL AND usable") / ROWS
        > 1
    )


def make_hot_key_timeline(spark, event_types, length):
    """Build one event per second for a single user and app, cycling through ``event_types``."""
    return spark.range(length).select(
        F.lit(event_types)[F.col("id") % len(event_types)].alias("kind"),
        F.lit("shared").alias("aid"),
        F.lit("app").alias("pkg"),
        F.timestamp_seconds("id").alias("ts"),
    )


@pytest.mark.parametrize("length", [600, 1800])
def test_partition_size_stays_bounded_as_timeline_grows(spark, small_slices, length):
    events = make_hot_key_timeline(spark, ["click", "show", "click"], length)
    attributed = per_key(events, USER_AND_APP, with_last_show)
    expected = [
        (second, (second + 2) // 3, second % 3 == 2) for second in range(length)
    ]
    assert_same_rows(
        attributed.select(F.unix_seconds("ts"), "prior_shows", "first_click"), expected
    )
    assert max_partition_rows(attributed) <= 2 * ROWS


def get_event_aggregate_sources(plans):
    """Return the nearest upstream shuffle or scan for each HashAggregate keyed on ``ts``."""
    aggregate_pattern = (
        r"HashAggregate\(keys=\[[^\]]*\bts#.*?(Exchange [^\n]*|Range |FileScan )"
    )
    return re.findall(aggregate_pattern, "\n".join(plans), re.DOTALL)


@pytest.mark.parametrize("length", [600, 1800])
def test_hot_key_deduplication_uses_enough_tasks(spark, small_slices, length):
    events = make_hot_key_timeline(spark, ["click", "show", "click"], length)
    duplicated_events = events.union(events.union(events).coalesce(1))
    expected = [
        (second, (second + 2) // 3, second % 3 == 2) for second in range(length)
    ]
    with recorded_plans(spark) as plans:
        attributed = per_key(duplicated_events, USER_AND_APP, with_last_show)
    assert_same_rows(
        attributed.select(F.unix_seconds("ts"), "prior_shows", "first_click"), expected
    )
    assert (
        min(
            max_shuffle_partitions("kind", [source])
            for source in get_event_aggregate_sources(plans)
        )
        >= length / ROWS
    )


def test_non_hot_key_deduplication_reuses_timeline_sort(spark, awkward):
    query = QUERIES["offer_frequency_response"]
    with recorded_plans(spark) as plans:
        assert_matches_sql(query(spark, awkward), query, awkward)
    assert not get_event_aggregate_sources(plans)
    assert max(plan.count("Sort [aid#") for plan in plans) == 1


def test_clicked_shows_are_counted_without_grouping_by_show(
    spark, awkward, small_slices
):
    query = QUERIES["offer_frequency_response"]
    with recorded_plans(spark) as plans:
        assert_matches_sql(query(spark, awkward), query, awkward)
    assert not re.search(r"keys=\[aid#[^\]]*prior_shows", "\n".join(plans))


def test_hot_key_funnel_has_bounded_partition_size(spark, small_slices):
    events = make_hot_key_timeline(spark, ["show", "click", "install"], 1800)
    attributed = per_key(events, USER_AND_APP, with_last_click)
    time_cols = map(F.unix_seconds, ["show_ts", "click_ts", "ts"])
    expected = [(second, second + 1, second + 2) for second in range(0, 1800, 3)]
    assert_same_rows(attributed.filter("kind = 'install'").select(*time_cols), expected)
    assert max_partition_rows(attributed.filter("prior_clicks > 0")) <= 2 * ROWS


def check_query_and_count_user_sorts(spark, folder, name):
    """Check a query against its reference SQL and return the max ``aid`` sort count in any plan."""
    with recorded_plans(spark) as plans:
        assert_matches_sql(QUERIES[name](spark, folder), QUERIES[name], folder)
    return max(plan.count("Sort [aid#") for plan in plans)


@pytest.mark.parametrize("name", ["offer_user_funnel", "install_click_attribution"])
def test_timelines_are_sorted_once(spark, awkward, name):
    assert check_query_and_count_user_sorts(spark, awkward, name) == 1


def test_runs_with_identical_uptime_are_spread_across_tasks(spark, small_slices):
    uptime = F.lit([0, 1800, 3601])[F.col("id") % 3].cast("bigint")
    columns = {"aid": F.lit("shared"), "first_uptime": uptime, "last_uptime": uptime}
    intervals = spark.range(1800).withColumns(columns)
    sessionized = per_key(
        intervals, ["aid"], lambda df, hot: with_session_start(df, 1800, hot)
    )
    expected = [(run_id, 3601 if run_id % 3 == 2 else 0) for run_id in range(1800)]
    assert_same_rows(sessionized.select("id", "session"), expected)
    assert max_partition_rows(sessionized.filter("session >= 0")) <= 2 * ROWS


def test_sessionization_sorts_runs_once(spark, awkward):
    with recorded_plans(spark) as plans:
        QUERIES["stream_play_sessions"](spark, awkward)
    assert {plan.count("Sort [aid#") for plan in plans if "Window" in plan} == {1}
