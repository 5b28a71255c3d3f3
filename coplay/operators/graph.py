"""Graph algorithms as iterative joins and aggregations over an edge table (``src``, ``dst``)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.operators.apps import AppIndex, build_app_index
from coplay.operators.groups import symmetrize_pairs
from coplay.operators.lookups import broadcast_if_small
from coplay.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

EDGE_COLUMNS = {"src": "dst"}

# Iterations per query plan, after which the result is materialized to truncate the lineage.
STEPS_PER_PLAN = 10


def encode_edge_ids(
    edges: DataFrame, *extra_nodes: DataFrame
) -> tuple[DataFrame, AppIndex]:
    """Encode node names as 64-bit ids, returning the materialized edges and the node index.

    Every iteration shuffles the endpoints of all edges, and a name may be thousands of bytes long.
    ``extra_nodes`` are columns of names that need an id even if they appear in no edge.
    """
    named_edges = materialize(edges, "named-edges")
    endpoints = named_edges.select(F.explode(F.array("src", "dst")))
    node_index = build_app_index(reduce(DataFrame.union, extra_nodes, endpoints))
    encoded = named_edges.withColumns(
        {col: node_index.encode(col) for col in ("src", "dst")}
    )
    return materialize(encoded, "edges"), node_index


def with_names(df: DataFrame, node_index: AppIndex) -> DataFrame:
    """Replace the ``node`` id with its ``pkgname``."""
    return node_index.name(df.withColumnRenamed("node", "app")).drop("app", "num")


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly and materialize the result. It must read its input only once."""
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % STEPS_PER_PLAN == 0 or iteration == iterations:
            state = materialize(state, "iteration")
    return state


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of materialized, undirected edges with its ``component`` representative.

    Each node merges into the lowest-hash connected node found locally, and this repeats on the
    contracted graph with a new hash until no edges remain. The graph shrinks by a constant factor
    each time, so even a long chain takes a logarithmic number of passes
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings: list[DataFrame] = []
    while True:
        mapping = materialize(
            _merge_local_components(edges, seed=len(mappings)), "merges"
        )
        contracted = (
            edges.join(mapping.toDF("src", "one"), "src")
            .join(mapping.toDF("dst", "other"), "dst")
            .where(F.col("one") != F.col("other"))
            .select(
                F.least("one", "other").alias("src"),
                F.greatest("one", "other").alias("dst"),
            )
        )
        edges, edge_count = materialize_with_count(contracted.distinct(), "edges")
        if not edge_count:
            break
        mappings.append(mapping)

    labels = mapping
    for previous_mapping in reversed(mappings):
        joined = previous_mapping.join(
            labels.toDF("component", "later"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def _merge_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash node connected to it within any Arrow batch of edges.

    The candidates always include its direct neighbours. Following paths within a batch needs no
    shuffle, and avoids many final passes once the graph has become small.
    """

    def find_batch_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hash_order = np.argsort(np.concatenate([batch.src_hash, batch.dst_hash]))
            nodes = pd.Index(
                np.concatenate([batch.src, batch.dst])[hash_order]
            ).unique()
            src = nodes.get_indexer(batch.src)
            dst = nodes.get_indexer(batch.dst)
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                lower, higher = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, higher, lower)
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"src": nodes, "dst": nodes[root]})

    hashes = {f"{col}_hash": F.xxhash64(F.lit(seed), col) for col in ("src", "dst")}
    star_edges = edges.withColumns(hashes).mapInPandas(find_batch_roots, edges.schema)
    min_hash_node = F.min_by("dst", hashes["dst_hash"]).alias("component")
    return star_edges.groupBy(F.col("src").alias("node")).agg(min_hash_node)


def propagate_labels(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Run synchronous label propagation over undirected edges, returning ``node`` and ``label``.

    A node starts with its ``label`` in ``nodes``, and then takes the most frequent one among itself
    and its neighbours, breaking ties by the smallest label. Intended for graphs of bounded degree.
    """
    self_loops = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    adjacency = _build_adjacency_lists(
        symmetrize_pairs(edges, EDGE_COLUMNS).unionByName(self_loops)
    )
    target = F.explode("targets").alias("node")
    top_label = F.mode("label", deterministic=True).alias("label")

    def update_labels(labels: DataFrame) -> DataFrame:
        return (
            labels.join(adjacency, "node")
            .select(target, "label")
            .groupBy("node")
            .agg(top_label)
        )

    return iterate(nodes, update_labels, iterations)


def personalized_pagerank(
    edges: DataFrame,
    personalization: DataFrame,
    score_cols: Sequence[str],
    iterations: int,
    reset_prob: float = 0.15,
) -> DataFrame:
    """Compute personalized PageRank, restarting each random walk with probability ``reset_prob``.

    Args:
        edges: Materialized ``src``, ``dst`` and the transition probability ``share``.
        personalization: ``node`` and its initial scores, one column in ``score_cols`` per walk.
            Any other columns group the rows into independent sets of walks.
    """
    keys = [name for name in personalization.columns if name not in score_cols]
    reset_scores = personalization.withColumns(
        {col: F.col(col) * reset_prob for col in score_cols}
    )
    damped = edges.withColumn("share", F.col("share") * (1 - reset_prob))
    transitions = broadcast_if_small(damped.withColumnRenamed("src", "node"))
    updates = {col: F.col(col) * F.col("share") for col in score_cols} | {
        "node": F.col("dst")
    }
    message_cols = [
        updates.get(name, F.col(name)).alias(name) for name in personalization.columns
    ]
    sums = [F.sum(col).alias(col) for col in score_cols]

    def update_scores(state: DataFrame) -> DataFrame:
        contributions = (
            state.join(transitions, "node").select(*message_cols).union(reset_scores)
        )
        return contributions.groupBy(*keys).agg(*sums)

    return iterate(personalization, update_scores, iterations)


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over directed edges of bounded out-degree.

    Args:
        origins: The ``node`` at which a search starts, and the name of that ``origin``.

    Returns:
        Each reachable ``node``, its minimum ``hops``, and the smallest ``origin`` at that distance.
    """
    adjacency = _build_adjacency_lists(edges)
    hops = F.col("hops")
    path = F.struct((hops + (F.col("place") > 0).cast("int")).alias("hops"), "origin")

    def expand_frontier(visited: DataFrame, frontier_depth: int) -> DataFrame:
        neighbors = F.coalesce(
            F.when(hops == frontier_depth, F.col("targets")), F.array()
        )
        candidates = F.posexplode(F.array_prepend(neighbors, F.col("node"))).alias(
            "place", "node"
        )
        paths = visited.join(adjacency, "node", "left").select(
            candidates, "hops", "origin"
        )
        return (
            paths.groupBy("node")
            .agg(F.min(path).alias("best"))
            .select("node", "best.*")
        )

    visited = origins.select("node", F.lit(0).alias("hops"), "origin")
    depth = 0
    while True:
        for _ in range(STEPS_PER_PLAN):
            visited = expand_frontier(visited, depth)
            depth += 1
        visited, metrics = materialize_with_metrics(
            visited, "reached", depth=F.max(hops)
        )
        if metrics["depth"] != depth:
            return visited


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Materialize each ``node`` with its list of ``targets``, which must be short."""
    targets = F.collect_list("dst").alias("targets")
    adjacency = edges.groupBy(F.col("src").alias("node")).agg(targets)
    return broadcast_if_small(materialize(adjacency, "adjacency"))
