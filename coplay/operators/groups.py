"""Collect groups of bounded size and generate pairs of their members."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.operators.ordering import top_per_key


def collect_bounded_groups(
    df: DataFrame, key: str, member: Column, limit: int, output_col: str
) -> DataFrame:
    """Collect each key's members into the array ``output_col`` if it has at most ``limit``.

    For a larger group the array is null. ``limit + 1`` rows are enough to detect an oversized
    group, so no map task emits more than that per key, and a hot key adds almost no shuffle cost.
    Groups within the limit are never truncated.
    """
    members = df.select(key, member.alias(output_col))
    capped = top_per_key(members, [key], [key], limit + 1, "_seen")
    grouped = capped.groupBy(key).agg(F.collect_list(output_col).alias(output_col))
    return grouped.withColumn(
        output_col, F.when(F.size(output_col) <= limit, F.col(output_col))
    )


def explode_member_pairs(groups: DataFrame, array_col: str) -> DataFrame:
    """Explode the bounded ``array_col`` into one (``first``, ``second``) row per pair of elements.

    ``first`` precedes ``second`` in the array. The pairs are generated without a shuffle.
    """
    later_members = F.slice(array_col, F.col("_place") + 2, F.size(array_col))
    # For an inner explode, Spark would add a filter that computes the array twice more.
    return (
        groups.select("*", F.posexplode_outer(array_col).alias("_place", "first"))
        .select("*", F.explode(later_members).alias("second"))
        .drop(array_col, "_place")
    )


def swap_pair_columns(
    pairs: DataFrame, column_map: Mapping[str, str], condition: Column
) -> DataFrame:
    """Swap each column in ``column_map`` with its counterpart in rows that match ``condition``."""
    counterparts = {
        **column_map,
        **{second: first for first, second in column_map.items()},
    }
    swapped = {
        name: F.when(condition, F.col(counterpart)).otherwise(F.col(name))
        for name, counterpart in counterparts.items()
    }
    return pairs.withColumns(swapped)


def symmetrize_pairs(
    pairs: DataFrame, column_map: Mapping[str, str], self_copies: int = 2
) -> DataFrame:
    """Emit each pair in both directions, in one pass over the input.

    Args:
        column_map: Maps each left column to its right column. The first entry is the pair's key.
        self_copies: The number of rows to emit for a self-pair: 0, 1 or 2.
    """
    left_key, right_key = next(iter(column_map.items()))
    copy_number = F.col("_copy")
    copies = pairs.withColumn("_copy", F.explode(F.lit([1, 2])))
    filtered = copies.filter(
        (F.col(left_key) != F.col(right_key)) | (copy_number <= self_copies)
    )
    return swap_pair_columns(filtered, column_map, copy_number == 2).drop("_copy")
