"""Update the audience table incrementally and emit daily change sets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.operators.audience import audience, offer_lists
from coplay.operators.days import get_latest_load_date, split_by_age
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.keyed_table import KeyedTable
from coplay.sources.outputs import literal_rows, replace_table
from coplay.sources.schemas import InputError
from coplay.sources.workspace import create_scratch_folder, scratch_scope

CHANGES_SCHEMA = "aid string, old_wave int, new_wave int, action string"


def open_audience_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the audience table, which stores each member's narrowest wave."""
    return KeyedTable(spark, f"{output_dir}/audience", "aid string, wave int", ["aid"])


def diff_audiences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two (``aid``, ``wave``) snapshots and return the users to "add", "remove" or "move"."""
    old_wave = F.col("old_wave")
    new_wave = F.col("new_wave")
    action = (
        F.when(old_wave.isNull(), "add")
        .when(new_wave.isNull(), "remove")
        .otherwise("move")
    )
    return (
        old.select("aid", F.col("wave").alias("old_wave"))
        .join(new.select("aid", F.col("wave").alias("new_wave")), "aid", "full")
        .filter(~old_wave.eqNullSafe(new_wave))
        .withColumn("action", action)
    )


def apply_changes(table: KeyedTable, changes: DataFrame, day: date) -> None:
    """Merge a day's change set into the audience table. The merge is idempotent."""
    updates = changes.withColumnRenamed("new_wave", "wave")
    table.merge(
        updates, {"day": day.isoformat()}, delete_when=F.col("action") == "remove"
    )


def update_audience(
    runs: DataFrame,
    installs: DataFrame,
    offers: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the audience table to the latest load date and return that day's change set.

    The change set is written to ``changes/dt=DAY`` before it is merged. The first run bootstraps
    the table with the previous day's audience.

    Raises:
        InputError: if the stored audience is newer than the inputs.
    """
    spark = runs.sparkSession
    table = open_audience_table(spark, output_dir)
    day = get_latest_load_date(runs, installs)
    if day is None:
        return literal_rows(spark, [], CHANGES_SCHEMA)
    path = f"{output_dir}/changes/dt={day}"
    stored_day = table.progress.get("day", "")
    if stored_day > day.isoformat():
        raise InputError(
            f"the inputs end on {day}, but the audience is as of {stored_day}"
        )
    if stored_day == day.isoformat():
        return spark.read.schema(CHANGES_SCHEMA).orc(path)

    def build_audience(known_runs: DataFrame, known_installs: DataFrame) -> DataFrame:
        neighbor_lists = offer_lists(known_runs, offers, rules=rules)
        return audience(known_installs.filter(F.col("aid").isNotNull()), neighbor_lists)

    def load_previous_audience() -> DataFrame:
        if table.is_new:
            table.merge(
                build_audience(
                    *(split_by_age(log, day, 1)[0] for log in (runs, installs))
                ),
                {},
            )
        return table.read()

    with scratch_scope():
        old, new = run_concurrently(
            spark, load_previous_audience, lambda: build_audience(runs, installs)
        )
        changes = replace_table(diff_audiences(old, new), path)
    apply_changes(table, changes, day)
    return changes


def audience_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users to add, remove or move between waves as of the latest load date."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_scratch_folder(spark, "audience")
    return update_audience(inputs.runs, inputs.installs, inputs.offers, output_dir)
