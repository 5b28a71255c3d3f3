"""Sessionization of each user's play intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.uptime import uptime_gap
from coplay.operators.ordering import with_running_aggregates


def with_session_start(intervals: DataFrame, max_gap: int, hot: bool) -> DataFrame:
    """Add ``session``, the start uptime of the session that each interval belongs to.

    Intervals of the same ``aid`` share a session if they overlap or are at most ``max_gap`` apart.

    Args:
        intervals: Rows with ``aid``, ``first_uptime`` and ``last_uptime``.
        hot: Whether a user may have too many intervals for one task. If so, the input should come
            from a scan rather than a shuffle, so that a retried task reads it in the same order.
    """
    start = F.col("first_uptime")
    prev_max_end = F.col("_reach")
    end_exprs = {"_reach": F.col("last_uptime")}
    # A stuck clock can give many intervals the same start. A row id tiebreaker lets slices split
    # them and gives both passes the same order, with a session's opening interval first.
    indexed = intervals.withColumn("_place", F.monotonically_increasing_id())
    order_by = [start, "_place"]
    with_prev_end = with_running_aggregates(
        indexed, ["aid"], order_by, maxima=end_exprs, sliced=hot, include_current=False
    )
    is_new_session = prev_max_end.isNull() | (
        (start > prev_max_end) & (uptime_gap(start, prev_max_end) > max_gap)
    )
    start_exprs = {"session": F.when(is_new_session, start)}
    sessionized = with_running_aggregates(
        with_prev_end, ["aid"], order_by, maxima=start_exprs, sliced=hot
    )
    return sessionized.drop("_place", "_reach")
