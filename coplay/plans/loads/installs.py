"""Maintain the install history used to build audiences."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.operators.days import get_load_dates, not_loaded_on
from coplay.sources.inputs import Inputs
from coplay.sources.keyed_table import AggregateTable
from coplay.sources.outputs import overwrite_day_partitions
from coplay.sources.workspace import create_scratch_folder


def open_install_history_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    """Open the table of the latest install per user and app, with its first load date."""
    schema = "aid string, pkg string, last_ts timestamp_ntz, loaded_on date"
    # Keep the latest install, breaking ties between duplicates by earliest load date.
    latest = F.max(
        F.struct("last_ts", (-F.unix_date("loaded_on")).alias("earliness"), "loaded_on")
    )
    aggregates = [latest[name].alias(name) for name in ("last_ts", "loaded_on")]
    return AggregateTable(
        spark, f"{output_dir}/history", schema, ["aid", "pkg"], aggregates, _is_expired
    )


def _is_expired(progress: Mapping[str, Any]) -> Column:
    """Match rows past the retention window, which reads hide immediately and compaction deletes."""
    return F.col("last_ts") < F.lit(progress.get("window_start")).cast("timestamp_ntz")


def _rejection_reason() -> Column:
    """Return the reason an install is rejected, or null if it is valid."""
    return F.coalesce(
        *(
            F.when(F.col(column).isNull(), f"no_{column}")
            for column in ("aid", "pkg", "ts")
        ),
        F.when(F.col("ts").cast("date") > F.col("dt"), "after_load_day"),
    )


def merge_installs(
    installs: DataFrame,
    output_dir: str,
    window_days: int = 30,
    days_per_merge: int = 15,
) -> DataFrame:
    """Merge new load dates into the install history, oldest first, and return the history.

    Each batch merges up to ``days_per_merge`` days, expires rows past the retention window and
    records its load dates, so an interrupted run resumes after the last committed batch. Merging
    scans neither the history nor previously merged days. Rejected rows are written to
    ``quarantine`` with a ``reason``.
    """
    history = open_install_history_table(installs.sparkSession, output_dir)
    merged_dates = {date.fromisoformat(day) for day in history.progress.get("days", [])}
    pending_dates = get_load_dates(installs.filter(not_loaded_on(merged_dates)))
    validated = installs.withColumn("reason", _rejection_reason())
    is_rejected = F.col("reason").isNotNull()
    rejected = validated.filter(is_rejected & F.col("dt").isin(pending_dates)).hint(
        "rebalance", "dt"
    )
    overwrite_day_partitions(rejected, f"{output_dir}/quarantine", pending_dates)

    for start in range(0, len(pending_dates), days_per_merge):
        batch_dates = pending_dates[start : start + days_per_merge]
        merged_dates.update(batch_dates)
        accepted = validated.filter(~is_rejected & F.col("dt").isin(batch_dates))
        progress = {
            "days": sorted(day.isoformat() for day in merged_dates),
            "window_start": (
                max(merged_dates) - timedelta(window_days - 1)
            ).isoformat(),
        }
        updates = accepted.withColumnsRenamed({"ts": "last_ts", "dt": "loaded_on"})
        history.add(updates.filter(~_is_expired(progress)), progress)
    return history.read()


def install_window_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 30-day install history from daily loads with late-arriving and duplicate rows."""
    return merge_installs(
        Inputs(spark, data_dir).installs, create_scratch_folder(spark, "installs")
    )
