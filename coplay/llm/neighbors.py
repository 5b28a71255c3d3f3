"""Approximate nearest neighbours by cosine, from multiprobe cross-polytope hash tables.

Vectors are shuffled to their bucket in each table, and queries to the buckets that they probe.
There all candidates are scored exactly. A crowded bucket is cut into tiles, so no candidate is
skipped and no task grows with it. The number of probes is not guessed but measured on the data.

Vectors that are null, zero, or hold a null or non-finite number take no part, nor do null ids.
Shorter vectors are filled with zeros. Rows that share an id count once, with their smallest vector.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.llm.arrays import to_list_array, flatten_list_array
from coplay.llm.batches import BATCH_BYTES, Columns, map_partitions, with_batch_columns
from coplay.llm.columns import with_join_hint
from coplay.llm.cross_polytope import CrossPolytopeHash
from coplay.operators.ordering import top_per_key
from coplay.sources.workspace import (
    leaves_only_result,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# About the most vectors, and the most queries, that meet in one piece of work.
TILE_ROWS = 512

# Tables are searched a few at a time. That bounds the shuffle on disk, and later tables report
# only candidates that match the best so far.
TABLES_PER_PASS = 2

_PROBES_PER_BATCH = 2**16
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class NeighborIndex:
    """Stored vectors (``id``, ``embedding``, ``buckets``), and the ``probes`` per table."""

    rows: DataFrame
    hasher: CrossPolytopeHash
    k: int
    probes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        recall: float = 0.98,
        tables: int = 8,
        bucket_rows: int = 256,
        tuning_rows: int = 256,
    ) -> NeighborIndex:
        """Index every row (``vec_id``, ``embedding``) for searches of the ``k`` nearest.

        Args:
            recall: The share of true neighbours to find.
            bucket_rows: About the rows per bucket, so the buckets multiply with the table.
            tuning_rows: The size of the sample whose true neighbours, found in one scan of all
                rows, show how many probes that recall takes.
        """
        if min(k, tables, bucket_rows, tuning_rows) < 1 or not 0 < recall <= 1:
            raise ValueError("counts must be positive, and recall a share above 0")
        sizes = {"count": F.count("*"), "dimension": F.max(F.size("embedding"))}
        usable, size = materialize_with_metrics(
            _filter_valid_vectors(vectors), "vectors", **sizes
        )
        bits = round(log2(max(size["count"] / bucket_rows, 4)))
        hasher = CrossPolytopeHash(size["dimension"] or 1, bits, tables)
        probes = _estimate_num_probes(
            _find_exact_neighbors(usable, usable, tuning_rows, k), hasher, recall
        )
        log.info(
            "probing %d of %d buckets in each of %d tables", probes, 2**bits, tables
        )
        return cls(
            materialize(_with_buckets(usable, hasher, 1), "index"), hasher, k, probes
        )

    @leaves_only_result
    def search(self, queries: DataFrame) -> DataFrame:
        """The nearest rows found for each query (``vec_id``, ``embedding``), but for its own id.

        A query that meets fewer than ``k`` rows probes more widely, in the end every bucket.

        Returns:
            ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision.
            Ties go to the smaller ``vec_id``.
        """
        waiting = _filter_valid_vectors(queries)
        probes = self.probes
        results = []
        while probes < 2**self.hasher.bits:
            found = self._probe(waiting, probes)
            served = found.filter(F.col("rank") == self.k).select("query_id")
            results.append(found.join(served, "query_id", "left_semi"))
            waiting = waiting.join(served.toDF("id"), "id", "left_anti")
            waiting, remaining = materialize_with_count(waiting, "waiting")
            if not remaining:
                break
            probes *= 4
        else:
            results.append(self._probe(waiting, 2**self.hasher.bits))
        return reduce(DataFrame.union, results)

    def _probe(self, queries: DataFrame, probes: int) -> DataFrame:
        probing = materialize(_with_buckets(queries, self.hasher, probes), "probes")
        crowded = with_join_hint(
            materialize(_find_skewed_buckets(self.rows, probing), "crowded")
        )
        best = probing.selectExpr(
            "id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score"
        )
        best, k = best.limit(0), self.k
        for table in range(0, self.hasher.tables, TABLES_PER_PASS):
            floors = best.filter(F.col("rank") == k).selectExpr(
                "query_id AS id", "score AS floor"
            )
            residents = _assign_tiles(self.rows, table, 1, crowded, "column")
            visitors = probing.join(floors, "id", "left")
            visitors = _assign_tiles(visitors, table, probes, crowded, "row")
            found = (
                residents.unionByName(visitors, allowMissingColumns=True)
                .groupBy("bucket", "row", "column")
                .applyInArrow(lambda tile: _rerank_tile(tile, k), _SCORE_SCHEMA)
            )
            best = materialize(
                _top(found.union(best.drop("rank")).distinct(), k), "nearest"
            )
        return best

    def measure_recall(
        self, queries: DataFrame, found: DataFrame, sample: int = 1000
    ) -> float:
        """The share of the true neighbours of up to ``sample`` queries that a search has found."""
        truth = _find_exact_neighbors(
            self.rows, _filter_valid_vectors(queries), sample, self.k
        )
        pairs = ["query_id", "vec_id"]
        true_pairs = queries.sparkSession.createDataFrame(truth.select(pairs))
        hits = found.join(F.broadcast(true_pairs), pairs).count()
        return hits / truth.num_rows if truth.num_rows else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda number: F.abs(number) < float("inf"))
    return (
        vectors.select(F.col("vec_id").cast("bigint").alias("id"), "embedding")
        .filter(
            F.col("id").isNotNull()
            & finite
            & F.exists("embedding", lambda number: number != 0)
        )
        .groupBy("id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_scaled_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Vectors as rows of doubles, scaled by a power of two so that no square overflows."""
    values, bounds = flatten_list_array(embeddings)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _with_buckets(
    usable: DataFrame, hasher: CrossPolytopeHash, probes: int
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        buckets = hasher.buckets(
            _to_scaled_matrix(batch["embedding"], hasher.dimension), probes
        )
        return {
            "buckets": to_list_array(
                buckets.ravel(), np.arange(len(batch) + 1) * buckets[0].size
            )
        }

    limit = BATCH_BYTES // (4 + probes // 8)
    embedding = F.col("embedding")
    return with_batch_columns(
        usable, hash_batch, "buckets array<bigint>", limit, embedding=embedding
    )


def _find_skewed_buckets(indexed: DataFrame, probing: DataFrame) -> DataFrame:
    """The buckets that need more than one tile: ``rows`` for queries, ``columns`` for vectors."""
    entries = [
        side.select(F.explode("buckets").alias("bucket"), F.lit(name).alias("side"))
        for name, side in {"rows": probing, "columns": indexed}.items()
    ]
    tiles = (
        F.greatest(
            F.ceil(F.count_if(F.col("side") == name) / TILE_ROWS), F.lit(1)
        ).alias(name)
        for name in ("rows", "columns")
    )
    return (
        DataFrame.union(*entries)
        .groupBy("bucket")
        .agg(*tiles)
        .filter("rows * columns > 1")
    )


def _assign_tiles(
    rows: DataFrame, table: int, probes: int, crowded: DataFrame, own: str
) -> DataFrame:
    """Send each row to its buckets of one pass: to one ``own`` row or column, and all along it."""
    across = "row" if own == "column" else "column"
    buckets = F.slice("buckets", table * probes + 1, TABLES_PER_PASS * probes)
    return (
        rows.withColumn("bucket", F.explode(buckets))
        .drop("buckets")
        .join(crowded, "bucket", "left")
        .fillna(1, ["rows", "columns"])
        .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
        .withColumn(across, F.explode(F.sequence(F.lit(0), F.col(f"{across}s") - 1)))
        .withColumn("is_query", F.lit(own == "row"))
        .drop("rows", "columns")
    )


def _rerank_tile(tile: pa.Table, k: int) -> pa.Table:
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks(), 1)
    ids = tile["id"].to_numpy()
    asks = tile["is_query"].to_numpy()
    floors = tile["floor"].fill_null(-1.0).to_numpy()[asks]
    query, found, score = _top_k_by_cosine(
        ids[asks], vectors[asks], ids[~asks], vectors[~asks], k, floors
    )
    return pa.table(
        {"query_id": ids[asks][query], "vec_id": ids[~asks][found], "score": score}
    )


def _top_k_by_cosine(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    floors: np.ndarray | float = -1.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best vectors that reach its floor: the places of both, and the cosines."""
    # Sums from left to right give a pair the same bits in every tile, unlike a matrix product.
    query_norms, norms = (
        np.sqrt(sum(np.square(side.T))) for side in (queries, vectors)
    )
    rough = queries @ vectors.T / np.outer(query_norms, norms)
    rough[query_ids[:, None] == ids] = -2
    kth = (
        np.partition(rough, -k, axis=1)[:, -k]
        if len(ids) > k
        else np.full(len(queries), -1)
    )
    query, found = np.nonzero(rough >= np.maximum(kth, floors)[:, None] - 1e-9)
    products = sum(
        one[query] * other[found] for one, other in zip(queries.T, vectors.T)
    )
    score = products / (query_norms[query] * norms[found])
    order = np.lexsort([ids[found], -score, query])
    best = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return query[best], found[best], score[best]


def _top(scores: DataFrame, k: int) -> DataFrame:
    ranked = top_per_key(scores, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", *scores.columns[1:])


def _find_exact_neighbors(
    indexed: DataFrame, queries: DataFrame, sample: int, k: int
) -> pa.Table:
    """By brute force, the ``k`` nearest of a sample of queries, with both vectors of each pair."""
    drawn = (
        queries.select("id", "embedding")
        .orderBy(F.xxhash64("id"))
        .limit(sample)
        .toArrow()
    )
    query_ids = drawn["id"].to_numpy()
    embeddings = drawn["embedding"].combine_chunks()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        floors = np.full(len(query_ids), -1.0)
        for batch in batches:
            vectors = _to_scaled_matrix(
                batch["embedding"], _to_scaled_matrix(embeddings, 1).shape[1]
            )
            asking = _to_scaled_matrix(embeddings, vectors.shape[1])
            ids = batch["id"].to_numpy()
            query, found, score = _top_k_by_cosine(
                query_ids, asking, ids, vectors, k, floors
            )
            kth = np.flatnonzero(
                np.arange(len(query)) - np.searchsorted(query, query) == k - 1
            )
            floors[query[kth]] = score[kth]
            pairs = {"query_id": query_ids[query], "vec_id": ids[found], "score": score}
            yield pairs | {"query": list(asking[query]), "vector": list(vectors[found])}

    schema = f"{_SCORE_SCHEMA}, query array<double>, vector array<double>"
    return _top(
        map_partitions(indexed.select("id", "embedding"), scan, schema, 2**19), k
    ).toArrow()


def _estimate_num_probes(
    truth: pa.Table, hasher: CrossPolytopeHash, recall: float
) -> int:
    """The fewest probes per table with which the given share of the true pairs meet."""
    if not truth.num_rows:
        return 2**hasher.bits
    queries, vectors = (
        _to_scaled_matrix(truth[side].combine_chunks(), hasher.dimension)
        for side in ("query", "vector")
    )
    homes, probes = hasher.buckets(vectors), 1
    while True:
        met_by_then = 0
        at_once = max(_PROBES_PER_BATCH // probes, 1)
        for start in range(0, len(queries), at_once):
            some = slice(start, start + at_once)
            meets = (hasher.buckets(queries[some], probes) == homes[some]).any(axis=1)
            met_by_then += np.logical_or.accumulate(meets, axis=1).sum(axis=0)
        if met_by_then[-1] >= recall * len(queries):
            return int(np.searchsorted(met_by_then, recall * len(queries))) + 1
        probes *= 4
