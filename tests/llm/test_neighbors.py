"""Tests for cross-polytope LSH nearest-neighbor search against a brute-force reference."""

import numpy as np
import pytest

from coplay.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from coplay.llm.neighbors import NeighborIndex
from coplay.llm.queries import nearest_embeddings
from tests.compare import assert_same_rows
from tests.llm.tables import read_table_rows, table, with_colliding_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows, k=5):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    norms = np.sqrt((vectors**2).sum(axis=1))
    neighbors = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [idx for idx in np.lexsort([ids, -scores]) if idx != query_idx][:k]
        for rank, idx in enumerate(top_k, 1):
            neighbors.append(
                (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            )
    return neighbors


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    hits = [
        (scores[q, vec_id], score)
        for q, _, vec_id, score in expected
        if (q, vec_id) in scores
    ]
    assert len(actual) == len(expected) and all(abs(a - b) < 1e-12 for a, b in hits)
    return len(hits) / len(expected)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / 2**0.5
    assert np.allclose(hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)))


@pytest.mark.parametrize("dimension", [1, 5, 64])
def test_probes_start_at_primary_bucket_and_cover_all_buckets(dimension):
    hasher = CrossPolytopeHash(dimension, bits=9, tables=2)
    vectors = np.random.default_rng(1).normal(size=(20, dimension))
    probed_buckets = hasher.buckets(vectors, 512)
    assert (probed_buckets[:, :, :1] == hasher.buckets(4 * vectors)).all()
    assert (np.sort(probed_buckets.reshape(20, -1)) == np.arange(1024)).all()


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(211, 24))[np.arange(4000) % 211]
    rows = list(enumerate((vectors + 0.2 * rng.normal(size=vectors.shape)).tolist()))
    df = table(spark, rows, VECTORS_SCHEMA)
    index = NeighborIndex.build(df, bucket_rows=16)
    queries_df = df.filter("vec_id % 50 = 0")
    result = index.search(queries_df)
    assert index.probes <= 2**index.hasher.bits / 50
    assert (
        index.measure_recall(queries_df, result)
        == recall(result.collect(), brute_force(rows))
        > 0.95
    )


def test_skewed_bucket_is_tiled_and_ties_break_by_lowest_id(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("coplay.llm.neighbors.TILE_ROWS", 7)
    vectors = np.random.default_rng(3).normal(size=(600, 9))
    vectors[::2] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = table(spark, rows, VECTORS_SCHEMA)
    result = NeighborIndex.build(df, tables=2).search(df.filter("vec_id % 50 = 0"))
    assert_same_rows(result, brute_force(rows))


def test_outlier_query_returns_k_neighbors(spark):
    vectors = 1 + 0.001 * np.random.default_rng(4).normal(size=(300, 8))
    index = NeighborIndex.build(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), tables=2
    )
    result = index.search(table(spark, [(-1, [-1.0] * 8)], VECTORS_SCHEMA))
    assert index.probes == 1 and sorted(row.rank for row in result.collect()) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [-2.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_colliding_columns(
        table(spark, [*rows, *enumerate(invalid, 10)], VECTORS_SCHEMA)
    )
    result = NeighborIndex.build(df, tables=3).search(df.filter("vec_id != 2"))
    assert_same_rows(
        result, [(1, 1, 2, 0.6), (1, 2, 3, -1.0), (3, 1, 2, -0.6), (3, 2, 1, -1.0)]
    )


def test_empty_input_returns_no_neighbors(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert NeighborIndex.build(empty_df, tables=1).search(empty_df).collect() == []


def test_nearest_embeddings_reaches_90_percent_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = brute_force(
        read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    )
    assert recall(nearest_embeddings(spark, data_dir).collect(), expected) >= 0.9
