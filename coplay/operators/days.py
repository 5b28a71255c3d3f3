"""Helpers for load dates and trailing date windows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_load_dates(*tables: DataFrame) -> list[date]:
    """Return the distinct load dates across the tables, in ascending order."""
    dates = reduce(DataFrame.union, (table.select("dt") for table in tables)).distinct()
    return sorted(row.dt for row in dates.collect())


def get_latest_load_date(*tables: DataFrame) -> date | None:
    """Return the latest load date across the tables, or None if they are all empty."""
    return max(get_load_dates(*tables), default=None)


def not_loaded_on(days: Iterable[date]) -> Column:
    """Build a ``dt`` filter excluding ``days``, using range predicates to allow file skipping."""
    days, one_day = set(days), timedelta(1)
    starts = sorted(day for day in days if day - one_day not in days)
    ends = sorted(day for day in days if day + one_day not in days)
    predicates = (
        (F.col("dt") < start) | (F.col("dt") > end) for start, end in zip(starts, ends)
    )
    return reduce(and_, predicates, F.lit(True))


def days_before(date_col: Column, end: date | None) -> Column:
    """Return the number of days from a date or timestamp to ``end``; negative if after ``end``."""
    return F.datediff(
        F.lit(end and end.isoformat()).cast("date"), date_col.cast("date")
    )


def in_window(date_col: Column, end: date | None, num_days: int) -> Column:
    """Check whether a date or timestamp is within the ``num_days`` days ending on ``end``."""
    return days_before(date_col, end).between(0, num_days - 1)


def split_by_age(
    df: DataFrame, end: date | None, num_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split into rows loaded before the ``num_days`` days ending on ``end``, and all later rows.

    Both filters compare ``dt`` directly, which allows partition pruning by load date.
    """
    start = F.date_sub(F.lit(end and end.isoformat()).cast("date"), num_days - 1)
    return df.filter(F.col("dt") < start), df.filter(F.col("dt") >= start)
