"""Skew handling: split hot keys from regular keys so that each gets a suitable query plan.

All devices that opt out of tracking share one id, which may account for a third of a log.
Shuffling by user once and doing the remaining work within partitions is the cheapest plan for all
other ids, but would send every row of the shared id to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextvars import ContextVar
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.operators.lookups import broadcast_if_small, is_broadcastable
from coplay.operators.tasks import SizeEstimate
from coplay.sources.workspace import materialize

# Number of hash buckets used to count keys, which bounds the data shuffled and collected.
BUCKETS = 4096

# A bucket is hot if it exceeds the median bucket size by both this row count and this fraction.
HOT_ROWS = 50_000
HOT_KEY_SHARE = 0.01

# Rows that join to the same list are salted into groups of about this many list items.
SHARE_ITEMS = 250_000

_split_size_estimate: ContextVar[SizeEstimate] = ContextVar("part_load")


def per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    fan_out: int = 1,
) -> DataFrame:
    """Apply a per-key ``transform(split_df, hot)`` to the regular and hot splits and union them.

    The regular split is partitioned by ``keys``, so aggregations and windows in ``transform`` need
    no further shuffle. The hot split, if any, stays distributed across all tasks: ``transform``
    must not apply a window partitioned by ``keys`` alone to it. Each row is in exactly one split.

    ``df`` is read more than once, so it should come from a scan rather than a shuffle.
    If ``transform`` expands a row into up to ``fan_out`` rows, the hot-key row threshold is divided
    by that factor. The number of partitions scales with the row count and fan-out.
    """

    def transform_split(split_df: DataFrame, row_count: int, hot: bool) -> DataFrame:
        estimate = SizeEstimate(row_count, row_count * fan_out)
        token = _split_size_estimate.set(estimate)
        try:
            return transform(
                split_df if hot else estimate.partition(split_df, keys), hot
            )
        finally:
            _split_size_estimate.reset(token)

    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    sizes = dict(df.groupBy(bucket).count().collect())
    total_count = sum(sizes.values())
    hot_buckets = _find_hot_buckets(sizes, HOT_ROWS / fan_out)
    if not hot_buckets:
        return transform_split(df, total_count, False)
    is_hot = bucket.isin(hot_buckets)
    hot_count = sum(sizes[bucket_id] for bucket_id in hot_buckets)
    regular_result = transform_split(df.filter(~is_hot), total_count - hot_count, False)
    return regular_result.unionByName(
        transform_split(df.filter(is_hot), hot_count, True)
    )


def get_split_size_estimate() -> SizeEstimate:
    """Return the size estimate of the current :func:`per_key` split, or an empty one outside it."""
    return _split_size_estimate.get(SizeEstimate())


def restore_partitioning(
    split_df: DataFrame, keys: Sequence[str], hot: bool
) -> DataFrame:
    """Restore a :func:`per_key` split's partitioning after a lookup that may have shuffled it.

    If the lookup was broadcast, Spark skips the redundant shuffle of a regular split. A hot
    split that is too large for one task is repartitioned round-robin.
    """
    estimate = get_split_size_estimate()
    return estimate.spread(split_df) if hot else estimate.partition(split_df, keys)


def make_list_joiner(
    df: DataFrame, lists: DataFrame, key: str, list_length: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins any :func:`per_key` split of ``df`` to materialized ``lists``.

    With ``list_length`` items each, joined rows are far wider than the inputs Spark sizes tasks by.
    If the lists are too large to broadcast, the split's size estimate therefore sets the partition
    count, and each frequent ``key`` is salted, with its list replicated for every salt value.
    """
    if is_broadcastable(lists):
        return lambda split_df: split_df.join(F.broadcast(lists), key)
    salt_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") * list_length / SHARE_ITEMS).alias("_shares")
    )
    frequent_keys = broadcast_if_small(
        materialize(salt_counts.filter("_shares > 1"), "frequent")
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    join_keys = [key, "_share"]

    def salt_and_repartition(side_df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            side_df.join(frequent_keys, key, "left")
            .withColumn("_share", salt)
            .drop("_shares")
        )
        return get_split_size_estimate().spread(salted, join_keys)

    def join_lists(split_df: DataFrame) -> DataFrame:
        salted_split = salt_and_repartition(
            split_df, F.pmod(F.xxhash64(*split_df.columns), num_salts)
        )
        replicated_lists = salt_and_repartition(
            lists, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_split.join(replicated_lists.hint("merge"), join_keys).drop(
            "_share"
        )

    return join_lists


def _find_hot_buckets(sizes: Mapping[int, int], min_excess_rows: float) -> list[int]:
    """Return the ids of the buckets with hot keys. A few regular keys may hash to them too."""
    median_size = median(sizes.get(bucket_id, 0) for bucket_id in range(BUCKETS))
    threshold = median_size + max(min_excess_rows, median_size * HOT_KEY_SHARE)
    return sorted(bucket_id for bucket_id, size in sizes.items() if size > threshold)
