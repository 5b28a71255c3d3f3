"""Helpers for document ranges, represented as rows with a ``start`` and an exclusive ``stop``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_ranges(ranges: DataFrame, doc_col: str) -> DataFrame:
    """Merge overlapping or adjacent ranges within each document, identified by ``doc_col``."""
    doc_window = Window.partitionBy(doc_col).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_range = F.col("start") > F.coalesce(prev_max_stop, F.lit(-1))
    return (
        ranges.withColumn("opening", F.when(is_new_range, F.col("start")))
        .withColumn("opening", F.max("opening").over(doc_window))
        .groupBy(doc_col, F.col("opening").alias("start"))
        .agg(F.max("stop").alias("stop"))
    )


def total_length(spans: Column) -> Column:
    """Return the total length of an array of ranges."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
