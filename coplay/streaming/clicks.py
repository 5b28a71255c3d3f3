"""Streaming attribution of clicks to preceding shows (impressions), regardless of arrival order.

All events are archived in date partitions. A batch reads only the dates and hours around its own
events, and never the match table, so its cost does not grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.operators.rates import AdLogs
from coplay.operators.skew import per_key
from coplay.operators.timeline import (
    USER_AND_APP,
    is_kind,
    get_timestamped_events,
    with_last_show,
)
from coplay.sources import files
from coplay.sources.inputs import Inputs
from coplay.sources.keyed_table import KeyedTable
from coplay.sources.workspace import materialize, create_scratch_folder
from coplay.streaming.runner import Progress, run_merge_stream

_SCHEMA = "aid string, pkg string, click_ts timestamp_ntz, show_ts timestamp_ntz, matched boolean"


def _epoch_hour() -> Column:
    """Return the event's wall-clock time as whole hours since 1970-01-01."""
    return F.unix_date(F.col("ts").cast("date")).cast("bigint") * 24 + F.hour("ts")


def _epoch_day(hour: Column) -> Column:
    return F.floor(hour / 24)


def _archive_events(events: DataFrame, path: str, batch_id: int) -> None:
    """Write events partitioned by epoch day and batch. A replay overwrites its own partitions."""
    dated_events = events.withColumns(
        {"day": _epoch_day(_epoch_hour()), "batch": F.lit(batch_id)}
    )
    writer = dated_events.write.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day", "batch").parquet(path, mode="overwrite")


def _read_affected_events(new_events: DataFrame, path: str) -> DataFrame:
    """Read the archived clicks that new events may affect, and their candidate shows.

    For each new event's user and app, this returns the clicks in the same or the next hour, and
    the shows in those two hours or the preceding one.
    """
    expanded = new_events.withColumn("step", F.explode(F.lit([-1, 0, 1])))
    hours = expanded.groupBy(
        *USER_AND_APP, (_epoch_hour() + F.col("step")).alias("hour")
    )
    hours = materialize(hours.agg((F.max("step") >= 0).alias("affected")), "hours")
    days = {
        f"day={day}"
        for (day,) in hours.select(_epoch_day(F.col("hour"))).distinct().collect()
    }
    spark = new_events.sparkSession
    partition_paths = [
        f"{path}/{name}" for name in files.list_names(spark, path) if name in days
    ]
    reader = spark.read.schema(new_events.schema).option("recursiveFileLookup", True)
    return (
        reader.parquet(*partition_paths)
        .withColumn("hour", _epoch_hour())
        .join(hours, [*USER_AND_APP, "hour"])
        .filter(is_kind("show") | F.col("affected"))
        .select(*new_events.columns)
    )


def _match_clicks(events: DataFrame) -> DataFrame:
    """Match each distinct click in materialized events to the latest show in the prior hour."""
    in_window = F.col("last_show") >= F.col("ts") - F.expr("INTERVAL 1 HOUR")
    clicks = per_key(events, USER_AND_APP, with_last_show).filter(is_kind("click"))
    return clicks.select(
        *USER_AND_APP,
        F.col("ts").alias("click_ts"),
        F.when(in_window, F.col("last_show")).alias("show_ts"),
        in_window.eqNullSafe(True).alias("matched"),
    )


def track_click_matches(
    ads: AdLogs, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Match each distinct click to the latest show for its user and app in the prior hour.

    Each batch matches its own clicks and recomputes earlier clicks that its shows may affect.
    """
    stream = get_timestamped_events(ads)
    archive_path = f"{output_dir}/events"
    keys = [*USER_AND_APP, "click_ts"]
    table = KeyedTable(stream.sparkSession, f"{output_dir}/clicks", _SCHEMA, keys)

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        events = new_events = materialize(batch, "arrived")
        if not table.is_new:
            events = materialize(
                new_events.union(_read_affected_events(new_events, archive_path)),
                "events",
            )
        _archive_events(new_events, archive_path, progress["batch"])
        table.merge(_match_clicks(events), progress)

    return run_merge_stream(table, stream, merge_batch, interval)


def stream_click_show_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clicks and shows; return each click with its preceding show or flagged unmatched."""
    ads = Inputs(spark, data_dir).ad_streams("show", "click")
    return track_click_matches(ads, create_scratch_folder(spark, "stream"))
