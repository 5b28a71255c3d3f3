"""Exact ranks and running aggregates that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coplay.operators.skew import get_split_size_estimate
from coplay.sources.workspace import materialize

Order = Sequence[Column | str]
Terms = Mapping[str, Column]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str = "rn"
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits of up to 1,000, Spark also applies the limit in every map task before the shuffle
    (``WindowGroupLimit``), so each task emits at most ``limit`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, rank_col: str, sliced: bool = True
) -> DataFrame:
    """Number each key's rows from 1 in the bigint column ``rank_col``, for groups of any size."""
    return with_running_aggregates(
        df, keys, order, sums={rank_col: F.lit(1)}, sliced=sliced
    )


def deduplicate_rows(
    df: DataFrame, keys: Sequence[str], order: Order, is_hot: bool
) -> DataFrame:
    """Deduplicate one split of the input within :func:`~coplay.operators.skew.per_key`.

    Rows that match on ``keys`` and ``order`` must match on all columns. A regular split reuses the
    sort that a scan in ``order`` needs anyway. A hot split is first repartitioned based on its row
    count: it compresses so well that one input partition may hold millions of rows.
    """
    if not is_hot:
        window = Window.partitionBy(*keys).orderBy(*order)
        is_first = F.row_number().over(window) == F.rank().over(window)
        return df.withColumn("_first", is_first).filter("_first").drop("_first")

    estimate = get_split_size_estimate()
    if estimate.tasks > 1:
        # Deduplicate per input partition first, so no task receives every copy of a frequent row.
        salted = df.withColumn("_source", F.spark_partition_id())
        df = estimate.spread(salted, salted.columns).distinct().drop("_source")
    return estimate.spread(df, df.columns).distinct()


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Terms | None = None,
    maxima: Terms | None = None,
    sliced: bool = True,
    include_current: bool = True,
) -> DataFrame:
    """Add running sums and maxima over each key's rows in ``order``.

    The rows are range-partitioned by key and order into evenly sized slices. Each slice is scanned
    independently, and a group that spans slices is offset by its totals from earlier ones. Without
    keys, the whole table is one group. Within :func:`~coplay.operators.skew.per_key`, the number of
    slices is based on the row count.

    Args:
        sums: Maps each output column name to the expression to sum.
        maxima: Maps each output column name to the expression whose non-null maximum is kept.
        sliced: Pass False to use a plain window when every group is known to be small.
        include_current: Whether the window frame includes the current row or only preceding rows.
    """
    sums, maxima = sums or {}, maxima or {}
    if not sliced:
        return df.withColumns(
            _window_aggregates(
                sums, maxima, _cumulative_window(keys, order, include_current)
            )
        )

    estimate = get_split_size_estimate()
    # Range bounds are nondeterministic, so materialize the slices to keep both reads consistent.
    partitioned = estimate.ranges(df, [*keys, *order]).withColumn(
        "_slice", F.spark_partition_id()
    )
    slices = materialize(partitioned, "slices")
    slice_keys = [*keys, "_slice"]
    offset = F.col("_before")
    adjusted_cols = {name: F.col(name) + F.zeroifnull(offset[name]) for name in sums}
    adjusted_cols |= {name: F.greatest(name, offset[name]) for name in maxima}
    # Only a slice's first group can start in an earlier slice: at most one offset row per slice.
    slice_offsets = F.broadcast(_compute_slice_offsets(slices, keys, sums, maxima))
    return (
        estimate.restore(slices, "_slice")
        .withColumns(
            _window_aggregates(
                sums, maxima, _cumulative_window(slice_keys, order, include_current)
            )
        )
        .join(slice_offsets, F.struct(*slice_keys) == F.col("_part"), "left")
        .withColumns(adjusted_cols)
        .drop("_slice", "_part", "_before")
    )


def _cumulative_window(
    keys: Sequence[str], order: Order, include_current: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)


def _window_aggregates(
    sums: Terms, maxima: Terms, window: WindowSpec
) -> dict[str, Column]:
    totals = {
        name: F.zeroifnull(F.sum(expr).over(window)) for name, expr in sums.items()
    }
    return totals | {name: F.max(expr).over(window) for name, expr in maxima.items()}


def _compute_slice_offsets(
    slices: DataFrame, keys: Sequence[str], sums: Terms, maxima: Terms
) -> DataFrame:
    """Aggregate preceding slices as ``_before`` for each group slice ``_part`` that has any."""
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    exprs = {**sums, **maxima}
    preceding = _cumulative_window(keys, ["_slice"], include_current=False)
    offsets = [
        agg_func(name).over(preceding).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    return (
        slices.groupBy(*keys, "_slice")
        .agg(
            *(agg_func(exprs[name]).alias(name) for name, agg_func in agg_funcs.items())
        )
        .withColumns(
            {"_before": F.struct(*offsets), "_earlier": F.count("*").over(preceding)}
        )
        .filter(F.col("_earlier") > 0)
        .select(F.struct(*keys, "_slice").alias("_part"), "_before")
    )
