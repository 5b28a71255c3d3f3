"""Load recent ad events and maintain their daily counts incrementally."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.operators.days import (
    days_before,
    get_latest_load_date,
    get_load_dates,
    not_loaded_on,
)
from coplay.operators.rates import (
    COUNTS,
    COUNTS_SCHEMA,
    RATES,
    AdLogs,
    union_ad_events,
    sum_event_counts,
    with_rates,
)
from coplay.sources.inputs import AD_TABLES, Inputs
from coplay.sources.keyed_table import AggregateTable
from coplay.sources.outputs import replace_table
from coplay.sources.schemas import conform_to_schema
from coplay.sources.workspace import materialize, create_scratch_folder, scratch_scope


def load_event_window(ads: AdLogs, output_dir: str, window_days: int = 3) -> DataFrame:
    """Overwrite each event type's table with the last ``window_days`` days of deduplicated events.

    Tables are named after their source logs and partitioned by ``event_date``. Rows outside the
    window, or with a null app or timestamp, are written to ``set_aside`` with a ``reason``.

    Returns:
        The stored events with their ``kind``, occurrence count (``copies``) and ``first_dt``.
    """
    ads = {kind: conform_to_schema(log, AD_TABLES[kind]) for kind, log in ads.items()}
    age_days = days_before(F.col("ts"), get_latest_load_date(*ads.values()))
    reason = (
        F.when(F.col("pkg").isNull(), "no_pkg")
        .when(F.col("ts").isNull(), "no_ts")
        .when(age_days >= window_days, "before_window")
        .when(age_days < 0, "after_window")
    )

    def write_events(kind: str) -> DataFrame:
        events = (
            ads[kind]
            .filter(reason.isNull())
            .groupBy("aid", "pkg", "ts")
            .agg(F.count("*").alias("copies"), F.min("dt").alias("first_dt"))
        )
        dated = events.withColumn("event_date", F.col("ts").cast("date"))
        stored = replace_table(
            dated, f"{output_dir}/{AD_TABLES[kind]}", ["event_date"], "parquet"
        )
        return stored.select(F.lit(kind).alias("kind"), *events.columns)

    validated = union_ad_events(ads).select(
        "kind", "aid", "pkg", "ts", "dt", reason.alias("reason")
    )
    rejected = validated.dropna(subset="reason").hint("rebalance")
    _, *tables = run_concurrently(
        validated.sparkSession,
        partial(replace_table, rejected, f"{output_dir}/set_aside"),
        *(partial(write_events, kind) for kind in ads),
    )
    return reduce(DataFrame.union, tables)


def open_daily_counts_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    """Open the table of counts per event date and app, with the latest contributing load date."""
    schema = f"event_day date, pkg string, {COUNTS_SCHEMA}, last_dt date"
    keys = ["event_day", "pkg"]
    aggregates = [*sum_event_counts(), F.max("last_dt").alias("last_dt")]
    return AggregateTable(spark, f"{output_dir}/daily_counts", schema, keys, aggregates)


def count_new_days(ads: AdLogs, merged_dates: Iterable[date]) -> DataFrame:
    """Count events per load date, ``event_day`` and app, pruning already merged partitions."""
    event_day = F.coalesce(F.col("ts").cast("date"), "dt").alias("event_day")
    events = union_ad_events(ads).filter(
        F.col("pkg").isNotNull() & not_loaded_on(merged_dates)
    )
    return events.groupBy("dt", event_day, "pkg").agg(*sum_event_counts())


def merge_daily_counts(ads: AdLogs, output_dir: str) -> DataFrame:
    """Merge new load dates into the daily counts, oldest first, and return counts and rates.

    Events are counted by event time, so late-arriving events update earlier days. Each load date
    is committed atomically with its counts, so a restart or replay cannot double-count it.
    """
    table = open_daily_counts_table(next(iter(ads.values())).sparkSession, output_dir)
    merged_dates = list(table.progress.get("days", []))
    with scratch_scope():
        pending = materialize(
            count_new_days(ads, map(date.fromisoformat, merged_dates)), "new-counts"
        )
        for day in get_load_dates(pending):
            merged_dates.append(day.isoformat())
            counts = pending.filter(F.col("dt") == day).withColumnRenamed(
                "dt", "last_dt"
            )
            table.add(counts, {"days": sorted(merged_dates)})
    return with_rates(table.read()).select(
        "event_day", "pkg", *COUNTS.values(), *RATES, "last_dt"
    )


def ad_event_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a three-day window of deduplicated impressions, clicks and installs."""
    return load_event_window(
        Inputs(spark, data_dir).ads(), create_scratch_folder(spark, "ad-events")
    )


def ad_daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily ad counts and rates, attributing late-arriving events to their event date."""
    return merge_daily_counts(
        Inputs(spark, data_dir).ads(), create_scratch_folder(spark, "ad-counts")
    )
