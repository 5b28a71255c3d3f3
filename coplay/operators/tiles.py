"""Two-sided salting that splits a join with skew on both sides into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.operators.lookups import broadcast_if_small
from coplay.sources.workspace import materialize


def assign_join_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Replace the join ``keys`` of two materialized tables with a salted ``tile`` key.

    Rows are replicated so that each matching left and right pair shares exactly one tile, with at
    most about ``rows_per_tile`` rows per side. Keys missing from either side are dropped. Both
    results are partitioned by tile with an explicit count, so AQE does not coalesce the partitions.
    """

    def count_salts(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.ceil(F.count("*") / rows_per_tile).alias(count_col)
        )

    grid_sizes = count_salts(left, "_rows").join(
        count_salts(right, "_columns"), list(keys)
    )
    grid_sizes = broadcast_if_small(materialize(grid_sizes, "tiles"))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(grid_sizes, list(keys))
            .withColumn(
                salt_col, F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_col}s"))
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .withColumn("tile", F.concat_ws("/", *keys, "_row", "_column"))
            .select("tile", *(name for name in df.columns if name not in keys))
            .repartition(num_partitions, "tile")
        )

    return assign_tiles(left, "_row", "_column"), assign_tiles(right, "_column", "_row")
