"""Click and conversion rates, updated incrementally from ad event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.nulls import all_not_null
from coplay.operators.audience import audience
from coplay.operators.rates import (
    COUNTS_SCHEMA,
    AdLogs,
    union_ad_events,
    sum_event_counts,
    with_rates,
)
from coplay.plans.lists import load_seed_lists
from coplay.sources.inputs import Inputs
from coplay.sources.keyed_table import AggregateTable, KeyedTable
from coplay.sources.workspace import materialize, create_scratch_folder
from coplay.streaming.runner import Progress, run_merge_stream


def track_hourly_rates(
    ads: AdLogs, offers: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain event counts per offer and clock hour from ad streams, and return the rates.

    The state store holds one small row per offer and hour, and only updated hours are written.
    """
    schema = f"pkg string, hour_start timestamp_ntz, {COUNTS_SCHEMA}"
    table = KeyedTable(
        offers.sparkSession, f"{output_dir}/hourly", schema, ["pkg", "hour_start"]
    )
    midnight = F.col("ts").cast("date").cast("timestamp_ntz")
    hour_start = (midnight + F.make_dt_interval(hours=F.hour("ts"))).alias("hour_start")
    timestamped_events = union_ad_events(ads, offers).filter(all_not_null("ts"))
    counts = timestamped_events.groupBy("pkg", hour_start).agg(*sum_event_counts())
    return with_rates(run_merge_stream(table, counts, table.merge, interval, "update"))


def track_audience_rates(
    ads: AdLogs,
    offers: DataFrame,
    members: DataFrame,
    output_dir: str,
    window_days: int = 3,
    interval: str | None = None,
) -> DataFrame:
    """Maintain rolling-window counts per offer, separately for ``members`` and all other users."""
    keys = ["pkg", "last_day", "in_audience"]
    schema = f"pkg string, last_day date, in_audience boolean, {COUNTS_SCHEMA}"
    path = f"{output_dir}/audience_rates"
    table = AggregateTable(offers.sparkSession, path, schema, keys, sum_event_counts())
    member_flags = materialize(
        members.select("aid", F.lit(True).alias("inside")), "members"
    )
    day = F.col("day")

    def merge_batch(events: DataFrame, progress: Progress) -> None:
        counts = (
            events.groupBy("aid", "pkg", F.col("ts").cast("date").alias("day"))
            .agg(*sum_event_counts())
            .join(member_flags, "aid", "left")
            .groupBy("pkg", day, F.col("inside").isNotNull().alias("in_audience"))
            .agg(*sum_event_counts())
            .withColumn(
                "last_day", F.explode(F.sequence(day, F.date_add(day, window_days - 1)))
            )
        )
        table.add(counts, progress)

    timestamped_events = union_ad_events(ads, offers).filter(all_not_null("ts"))
    return with_rates(
        run_merge_stream(table, timestamped_events, merge_batch, interval)
    )


def stream_hourly_offer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's hourly click and conversion rates from the ad log streams."""
    inputs = Inputs(spark, data_dir)
    return track_hourly_rates(
        inputs.ad_streams(), inputs.offers, create_scratch_folder(spark, "stream")
    )


def stream_audience_rates(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Compute rolling three-day rates by offer and audience membership from the ad log streams."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    members = audience(inputs.installs, load_seed_lists(inputs, ranking))
    return track_audience_rates(inputs.ad_streams(), inputs.offers, members, output_dir)
