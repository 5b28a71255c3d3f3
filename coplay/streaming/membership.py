"""Audience membership, updated incrementally from a stream of installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import assign_wave
from coplay.functions.nulls import all_not_null
from coplay.operators.audience import get_seed_games
from coplay.operators.lookups import broadcast_offers
from coplay.plans.lists import load_seed_lists
from coplay.sources.inputs import Inputs
from coplay.sources.keyed_table import KeyedTable
from coplay.sources.workspace import materialize, create_scratch_folder
from coplay.streaming.runner import run_merge_stream


def track_membership(
    installs: DataFrame,
    seed_lists: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each member's best rank, wave, and first and last qualifying install times.

    The state store holds one small row per member, and each batch writes only its own members.

    Args:
        installs: A stream of installs.
        seed_lists: The offers' static neighbor lists.
    """
    schema = "aid string, best_rn int, wave int, first_ts timestamp_ntz, last_ts timestamp_ntz"
    table = KeyedTable(
        seed_lists.sparkSession, f"{output_dir}/members", schema, ["aid"]
    )
    members = (
        installs.filter(all_not_null("aid"))
        .join(broadcast_offers(materialize(get_seed_games(seed_lists), "seeds")), "pkg")
        .groupBy("aid")
        .agg(
            F.min("rn").alias("best_rn"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("wave", assign_wave(F.col("best_rn")))
    )
    return run_merge_stream(table, members, table.merge, interval, "update")


def stream_audience_membership(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Compute audience members and their waves from the stream of installs."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    seed_lists = load_seed_lists(inputs, ranking)
    return track_membership(inputs.stream("device_installs"), seed_lists, output_dir)
