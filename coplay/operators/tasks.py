"""Partition sizing by row count, so that a larger input means more tasks, not larger ones.

Spark sizes a task by its compressed input bytes. That is a poor predictor of memory use when the
task sorts and aggregates several times, or expands each row into many.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame

# Target input rows per task for a chain of sorts, windows and aggregations.
TASK_ROWS = 250_000

# Target generated rows (pairs or candidates) per task. These are narrow and aggregated immediately.
TASK_MADE_ROWS = 1_000_000


@dataclass(frozen=True)
class SizeEstimate:
    """Upper bounds on a step's input row count (``rows``) and generated row count (``made``)."""

    rows: int = 0
    made: int = 0

    @property
    def tasks(self) -> int:
        """The minimum number of tasks needed to stay within the per-task row targets."""
        return max(1, ceil(self.rows / TASK_ROWS), ceil(self.made / TASK_MADE_ROWS))

    def partition(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Hash-partition by ``keys`` into enough partitions for the estimated size."""
        return self.spread(df, keys) if self.tasks > 1 else df.repartition(*keys)

    def spread(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Repartition by ``keys``, or round-robin without keys, unless the data fits in one task.

        The partition count is an explicit multiple of the core count, so AQE does not coalesce it.
        """
        return df.repartition(self._partitions(df), *keys) if self.tasks > 1 else df

    def ranges(self, df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        """Range-partition on ``order_by`` into enough partitions for the estimated size."""
        if self.tasks == 1:
            return df.repartitionByRange(*order_by)
        return df.repartitionByRange(self._partitions(df), *order_by)

    def restore(self, df: DataFrame, partition_id_col: str) -> DataFrame:
        """Restore one task per range for materialized :meth:`ranges`, using ``partition_id_col``.

        Hash partitioning would put several ranges in one task and leave other tasks empty.
        """
        return (
            df.repartitionById(self._partitions(df), partition_id_col)
            if self.tasks > 1
            else df
        )

    def _partitions(self, df: DataFrame) -> int:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return ceil(self.tasks / num_cores) * num_cores
