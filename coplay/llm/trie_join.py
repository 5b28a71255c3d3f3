"""Hamming-distance similarity join of 64-bit keys, implemented as a binary trie self-join.

Nodes at the same depth are traversed in pairs. Taking different branches adds one to a pair's
distance, and the pair is pruned once it exceeds the distance budget or either node is empty.

Matching keys differ by at most half the budget in one of their 32-bit halves. Two tries are
therefore traversed, one starting with each half, each limited to half the budget on its first 32
levels. Near the root, where the trie is dense, this keeps the pair count linear in the depth
instead of cubic.

Spark joins expand a pair eight levels at a time while either of its nodes is large. The remaining
levels are traversed in a single task, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.llm.arrays import flatten_list_array
from coplay.llm.batches import Columns, map_batches
from coplay.llm.columns import with_join_hint
from coplay.sources.outputs import literal_rows
from coplay.sources.workspace import (
    leaves_only_result,
    materialize,
    materialize_with_metrics,
)

# Nodes with at most this many keys are processed within a single task.
SMALL_NODE = 8192

# Trie levels expanded per join, and the maximum number of node pairs a task expands at a time.
STRIDE = 8
FRONTIER_LIMIT = 2**16

_NODE_KEYS = ["trie", "node"]


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= 32 else max_distance


@leaves_only_result
def hamming_links(keys: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``src``, ``dst``) spanning the connected components of the similarity graph.

    Two keys are adjacent if they differ in at most ``max_distance`` bits. ``keys`` must be a
    materialized table with a distinct bigint column ``key``. Each task reduces its matches to a
    spanning forest, so a dense cluster yields about as many edges as it has keys.
    """
    key = F.col("key")
    swapped = F.shiftleft(key, 32).bitwiseOR(F.shiftrightunsigned(key, 32))
    members = keys.select(F.posexplode(F.array(key, swapped)).alias("trie", "key"))
    roots = [(trie, 0, 0, 0) for trie in (0, 1)]
    pairs = literal_rows(
        keys.sparkSession, roots, "trie int, one bigint, other bigint, errors int"
    )

    edge_dfs = []
    for depth in range(STRIDE, 65, STRIDE):
        members = members.withColumn("node", F.shiftrightunsigned(key, 64 - depth))
        nodes = materialize(
            members.groupBy(*_NODE_KEYS).agg(F.count("*").alias("size")), "nodes"
        )
        children = _expand_node_pairs(
            pairs, nodes, _distance_budget(depth, max_distance)
        )
        pairs, metrics = materialize_with_metrics(
            children, "node-pairs", large=F.count_if("large")
        )
        large_nodes = materialize(
            nodes.filter(F.col("size") > SMALL_NODE), "large-nodes"
        )
        small_members = members.join(
            with_join_hint(large_nodes), _NODE_KEYS, "left_anti"
        )
        edge_dfs.append(
            _link_subtries_locally(
                pairs.filter("NOT large"), small_members, depth, max_distance
            )
        )
        if not metrics["large"]:
            break
        pairs = pairs.filter("large")
        pending_nodes = pairs.select(
            "trie", F.explode(F.array("one", "other")).alias("node")
        )
        members = materialize(
            members.join(pending_nodes, _NODE_KEYS, "left_semi"), "members"
        )
    return reduce(DataFrame.union, edge_dfs).distinct()


def _expand_node_pairs(pairs: DataFrame, nodes: DataFrame, budget: int) -> DataFrame:
    """Expand ``pairs`` to pairs of descendant ``nodes`` within the budget, flagging large ones."""
    node, flip_mask = F.col("node"), F.col("flip")
    flip_masks = [mask for mask in range(2**STRIDE) if mask.bit_count() <= budget]
    branch = node.bitwiseAND(2**STRIDE - 1).bitwiseXOR(flip_mask)
    partners = nodes.toDF("trie", "partner", "partner_size")
    return (
        pairs.join(
            nodes.withColumn("one", F.shiftrightunsigned(node, STRIDE)), ["trie", "one"]
        )
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("errors", F.col("errors") + F.bit_count(flip_mask))
        .withColumn("partner", F.shiftleft("other", STRIDE).bitwiseOR(branch))
        .filter(F.col("errors") <= budget)
        .filter("one != other OR node < partner OR node = partner AND size > 1")
        .join(partners, ["trie", "partner"])
        .withColumn("large", F.greatest("size", "partner_size") > SMALL_NODE)
        .selectExpr("trie", "node AS one", "partner AS other", "errors", "large")
    )


def _link_subtries_locally(
    pairs: DataFrame, members: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    subtries = members.groupBy(*_NODE_KEYS).agg(F.sort_array(F.collect_list("key")))
    for side in ("one", "other"):
        pairs = pairs.join(subtries.toDF("trie", side, f"{side}_keys"), ["trie", side])
    build_forest = partial(_spanning_forest, depth=depth, max_distance=max_distance)
    return map_batches(pairs, build_forest, "src bigint, dst bigint", batch_bytes=2**20)


def _spanning_forest(batch: pa.RecordBatch, depth: int, max_distance: int) -> Columns:
    keys, offsets = flatten_list_array(
        pa.concat_arrays([batch["one_keys"], batch["other_keys"]])
    )
    keys = keys.view(np.uint64)
    is_swapped = np.repeat(np.tile(batch["trie"].to_numpy(), 2), np.diff(offsets))
    original_keys = np.where(is_swapped, keys << 32 | keys >> 32, keys).view(np.int64)
    unique_keys, key_ids = np.unique(original_keys, return_inverse=True)

    (left_start, right_start), (left_end, right_end) = offsets[:-1].reshape(
        2, -1
    ), offsets[1:].reshape(2, -1)
    pairs = np.stack(
        [left_start, left_end, right_start, right_end, batch["errors"].to_numpy()]
    ).astype(np.int32)
    root = np.arange(len(unique_keys))
    for matches in _traverse_node_pairs(keys, pairs, depth, max_distance):
        endpoints = key_ids[matches]
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
    non_root = unique_keys != unique_keys[root]
    return {"src": unique_keys[non_root], "dst": unique_keys[root[non_root]]}


def _traverse_node_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse node pairs bit by bit, yielding the indices of matching keys as (2, n) arrays.

    A node is a range of sorted ``keys``. Each column of ``pairs`` holds two such ranges and the
    Hamming distance between their prefixes.
    """

    @cache
    def cumulative_ones(level: int) -> np.ndarray:
        return np.cumsum(
            np.append(False, keys >> (63 - level) & 1 == 1), dtype=np.int32
        )

    def split_node(start: np.ndarray, end: np.ndarray, level: int) -> list[tuple]:
        middle = end - (cumulative_ones(level)[end] - cumulative_ones(level)[start])
        return [(start, middle), (middle, end)]

    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        # Single-key nodes never branch, so compare a pair of them directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = pairs[[0, 2]][:, is_leaf_pair]
        yield leaves[
            :, np.bitwise_count(keys[leaves[0]] ^ keys[leaves[1]]) <= max_distance
        ]
        if is_leaf_pair.all():
            continue
        left_start, left_end, right_start, right_end, distances = pairs[
            :, ~is_leaf_pair
        ]
        children = np.hstack(
            [
                np.stack([*left, *right, distances + (left_bit != right_bit)])
                for left_bit, left in enumerate(split_node(left_start, left_end, depth))
                for right_bit, right in enumerate(
                    split_node(right_start, right_end, depth)
                )
            ]
        )
        non_empty = (children[0] < children[1]) & (children[2] < children[3])
        children = children[
            :, non_empty & (children[4] <= _distance_budget(depth + 1, max_distance))
        ]
        # Deduplicate the symmetric child pairs produced by a node paired with itself.
        children = children[:, keys[children[0]] <= keys[children[2]]]
        for start in range(0, children.shape[1], FRONTIER_LIMIT):
            stack.append((depth + 1, children[:, start : start + FRONTIER_LIMIT]))
