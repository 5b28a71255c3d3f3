"""Tests for the general-purpose operators against plain Python reference results."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coplay.operators.apps import app_id
from coplay.operators.graph import (
    connected_components,
    encode_edge_ids,
    find_nearest_origins,
    with_names,
)
from coplay.operators.groups import (
    symmetrize_pairs,
    collect_bounded_groups,
    explode_member_pairs,
)
from coplay.operators.nearest import nearest_by_cosine
from coplay.operators.ordering import number_rows, with_running_aggregates
from coplay.operators.sessions import with_session_start
from coplay.operators.timeline import with_last_click
from tests.compare import assert_same_rows
from tests.tables import LARGEST, SMALLEST, make_df


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("sliced", [True, False])
def test_running_aggregates_match_reference_with_and_without_slicing(
    spark, many_slices, sliced, include_current
):
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", None, None, "a", "b"]
    rows = [
        (rng.choice(keys), at, rng.choice([None, rng.randrange(999)]))
        for at in range(300)
    ]
    result = with_running_aggregates(
        make_df(spark, rows, "key string, at int, value int"),
        ["key"],
        [F.desc("at")],
        sums={"total": F.col("at")},
        maxima={"most": F.col("value")},
        sliced=sliced,
        include_current=include_current,
    )
    expected = []
    for key, at, value in rows:
        window_rows = [
            row for row in rows if row[0] == key and row[1] > at - include_current
        ]
        running_max = max(
            (row[2] for row in window_rows if row[2] is not None), default=None
        )
        expected.append(
            (key, at, value, sum(row[1] for row in window_rows), running_max)
        )
    assert_same_rows(result, expected)


def test_number_rows_splits_large_group_across_partitions(spark, many_slices):
    numbered = number_rows(spark.range(4000), [], [F.desc("id")], "place")
    rows = numbered.withColumn("task", F.spark_partition_id()).collect()
    assert all(row.place == 4000 - row.id for row in rows)
    assert len({row.task for row in rows}) > 3


def test_collects_small_groups_and_returns_null_for_oversized_groups(spark):
    sizes = {"one": 1, "full": 5, "over": 6, "hot": 900}
    members = [(key, i) for key, size in sizes.items() for i in range(size)]
    df = make_df(spark, members, "k string, n int")
    groups = dict(
        collect_bounded_groups(df.repartition(7), "k", F.col("n"), 5, "ns").collect()
    )
    assert sorted(groups.pop("full")) == [0, 1, 2, 3, 4]
    assert groups == {"one": [0], "over": None, "hot": None}


def test_explode_member_pairs_emits_each_combination_once(spark):
    groups = [[], [1], [1, 1], [4, 3, 2, 1]]
    pairs = explode_member_pairs(
        make_df(spark, zip(groups), "members array<int>"), "members"
    )
    assert_same_rows(
        pairs, [pair for group in groups for pair in combinations(group, 2)]
    )


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_symmetrize_pairs_emits_both_directions(spark, copies):
    pairs = make_df(spark, [("a", "b"), ("c", "c")], "x string, y string")
    expected = [("a", "b"), ("b", "a")] + [("c", "c")] * copies
    assert_same_rows(symmetrize_pairs(pairs, {"x": "y"}, copies), expected)


@pytest.mark.parametrize("hot", [True, False])
def test_attributes_installs_to_last_click_and_preceding_show(spark, many_slices, hot):
    rng = random.Random(2)

    def make_events(kind, count):
        start = datetime(2025, 3, 30)
        samples = ((rng.choice("hhhab"), rng.randrange(200)) for _ in range(count))
        return [
            (kind, aid, "app", start + timedelta(minutes=minutes))
            for aid, minutes in samples
        ]

    def get_timestamps_up_to(events, aid, cutoff):
        return {
            ts for _, user, _, ts in events if user == aid and cutoff and ts <= cutoff
        }

    shows = make_events("show", 40)
    clicks = make_events("click", 60)
    installs = make_events("install", 200)
    schema = "kind string, aid string, pkg string, ts timestamp_ntz"
    result = with_last_click(make_df(spark, shows + clicks + installs, schema), hot)
    expected = []
    for _, aid, _, install_ts in set(installs):
        prior_clicks = get_timestamps_up_to(clicks, aid, install_ts)
        click_ts = max(prior_clicks, default=None)
        show_ts = max(get_timestamps_up_to(shows, aid, click_ts), default=None)
        expected.append((aid, install_ts, click_ts, show_ts, len(prior_clicks)))
    columns = ["aid", "ts", "click_ts", "show_ts", "prior_clicks"]
    assert_same_rows(result.filter("kind = 'install'").select(*columns), expected)


@pytest.mark.parametrize("hot", [True, False])
def test_sessionization_merges_overlapping_and_nearby_spans(spark, many_slices, hot):
    sessions = {
        SMALLEST: [(SMALLEST, SMALLEST)],
        0: [(0, 500), *[(0, 0)] * 20, (5, 6), (100, 101), (510, 520)],
        531: [(start, start) for start in range(531, 1500, 10)],
        LARGEST - 10: [(LARGEST - 10, LARGEST - 10), (LARGEST, LARGEST)],
    }
    expected = [
        ("u", *span, start) for start, spans in sessions.items() for span in spans
    ]
    schema = "aid string, first_uptime bigint, last_uptime bigint"
    spans = make_df(spark, [row[:3] for row in expected], schema)
    assert_same_rows(with_session_start(spans, 10, hot), expected)


def test_connected_components_merges_long_chain_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(400)]
    random.Random(5).shuffle(chain)
    edges = make_df(
        spark, [*chain, ("x", "y"), ("y", "z"), ("x", "z")], "src string, dst string"
    )
    groups = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert_same_rows(groups.drop("component"), [("n000", 401), ("x", 3)])


def test_encode_edge_ids_reseeds_on_hash_collision(spark, monkeypatch):
    def collide_on_first_seed(name, seed):
        return app_id(F.length(name) if seed == 0 else name, seed)

    monkeypatch.setattr("coplay.operators.apps.app_id", collide_on_first_seed)
    rows = [("a", "x" * 2000, 0.5), ("x" * 2000, "a", 1.0)]
    named_edges = make_df(spark, rows, "src string, dst string, share double")
    edges, nodes = encode_edge_ids(
        named_edges, make_df(spark, zip(["b", None]), "pkg string")
    )
    assert edges.dtypes[:2] == [("src", "bigint"), ("dst", "bigint")]
    assert (nodes.size, nodes.seed) == (3, 1)
    targets = with_names(edges.selectExpr("dst AS node", "share"), nodes)
    assert_same_rows(targets.select("pkgname", "share"), [row[1:] for row in rows])


def test_find_nearest_origins_follows_directed_edges_to_any_depth(spark):
    chain = [(f"n{i:02}", f"n{i + 1:02}") for i in range(11)]
    edges = make_df(
        spark, [*chain, ("a", "n01"), ("upstream", "a")], "src string, dst string"
    )
    origins = make_df(spark, zip(["n00", "a", "alone"]), "node string")
    reached = find_nearest_origins(edges, origins.withColumn("origin", F.col("node")))
    expected = [(name, 0, name) for name in ("n00", "a", "alone")]
    assert_same_rows(
        reached, expected + [(f"n{hops:02}", hops, "a") for hops in range(1, 12)]
    )


@pytest.mark.parametrize("count", [1, 300])
def test_nearest_neighbor_is_exact_across_cells_with_duplicate_vectors(
    spark, monkeypatch, count
):
    monkeypatch.setattr("coplay.operators.nearest.TILE_ROWS", 20)
    points = np.random.default_rng(3).normal(size=(count, 4))
    points[: count // 3] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    result = nearest_by_cosine(
        make_df(spark, rows, "name string, vector array<double>")
    ).collect()
    cosines = points @ points.T - 9 * np.eye(count)
    assert len(result) == count
    for name, nearest, _ in result:
        if count == 1:
            assert nearest is None
        else:
            assert cosines[int(name), int(nearest)] == pytest.approx(
                cosines[int(name)].max()
            )


def test_fraction_of_pairs_compared_decreases_with_catalogue_size(spark):
    def measure_compared_fraction(count):
        rng = np.random.default_rng(count)
        centers = rng.normal(size=(count // 40, 32))
        points = centers[np.arange(count) % len(centers)] + 0.2 * rng.normal(
            size=(count, 32)
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
        vectors = make_df(spark, rows, "name string, vector array<double>")
        result = nearest_by_cosine(vectors, slack=0.001).collect()
        cosines = points @ points.T - 9 * np.eye(count)
        for name, nearest, _ in result:
            assert cosines[int(name), int(nearest)] >= cosines[int(name)].max() - 0.001
        return sum(row.compared for row in result) / count**2

    assert measure_compared_fraction(4000) < min(
        measure_compared_fraction(400) / 2, 0.05
    )
