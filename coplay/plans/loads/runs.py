"""Validate raw app runs, load them into a typed table and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.functions.uptime import parse_uptime
from coplay.operators.days import get_load_dates
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import overwrite_day_partitions
from coplay.sources.schemas import conform_to_schema
from coplay.sources.workspace import create_scratch_folder

ACCEPTED = "ok"


def validate_runs(runs: DataFrame) -> DataFrame:
    """Parse ``uptime``, keep its text as ``raw_uptime`` and record each row's first failed check."""
    status = F.when(
        F.col("raw_uptime").isNotNull() & F.col("uptime").isNull(), "bad_uptime"
    )
    for column in ("aid", "pkgname", "uptime", "gp"):
        status = status.when(F.col(column).isNull(), f"no_{column}")
    return (
        conform_to_schema(runs, "app_runs")
        .withColumns(
            {"raw_uptime": F.col("uptime"), "uptime": parse_uptime(F.col("uptime"))}
        )
        .withColumn("status", status.otherwise(ACCEPTED))
    )


def load_runs(runs: DataFrame, output_dir: str) -> DataFrame:
    """Load ``runs`` into the ``app_runs`` and ``quarantine`` tables under ``output_dir``.

    Both are ORC tables partitioned by ``dt``. Reloading a day overwrites its partition in both
    tables and leaves other partitions unchanged.

    Returns:
        The union of both tables, with each row's ``status``.
    """
    validated = validate_runs(runs)
    load_dates = get_load_dates(runs)
    is_valid = F.col("status") == ACCEPTED
    valid_runs = validated.filter(is_valid).drop("raw_uptime", "status")
    # Rebalance the few invalid rows to avoid writing one small file per task and day.
    invalid_runs = validated.filter(~is_valid).hint("rebalance", "dt")
    accepted, quarantine = run_concurrently(
        runs.sparkSession,
        lambda: overwrite_day_partitions(
            valid_runs, f"{output_dir}/app_runs", load_dates
        ),
        lambda: overwrite_day_partitions(
            invalid_runs, f"{output_dir}/quarantine", load_dates
        ),
    )
    return accepted.withColumn("status", F.lit(ACCEPTED)).unionByName(
        quarantine.drop("raw_uptime")
    )


def app_run_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the raw runs so that a malformed uptime cannot fail the ranking job."""
    return load_runs(Inputs(spark, data_dir).runs, create_scratch_folder(spark, "runs"))
