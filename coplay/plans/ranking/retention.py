"""Player retention by game, which indicates how quickly a game's audience becomes stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coplay.functions.measures import safe_divide
from coplay.functions.nulls import all_not_null
from coplay.functions.uptime import parse_uptime
from coplay.operators.activity import filter_game_runs
from coplay.operators.days import get_load_dates
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs

_SECONDS_PER_DAY = 86_400


def build_retention_cohorts(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute daily retention for cohorts defined by game and first play date (UTC ``uptime``).

    Dates outside the load date range are dropped to exclude incorrect device clocks. This also
    bounds the set of play dates per user and game, and the number of rows per cohort.

    Returns:
        One row per ``pkgname``, ``cohort_day`` and ``age`` in days, with ``cohort_users``,
        ``active_users`` (played on that day), ``retention`` (active share of the cohort) and
        ``remaining_users`` (played on that day or later).
    """
    load_dates = get_load_dates(runs)
    date_bounds = (
        F.unix_date(F.lit(agg_fn(load_dates, default=None)).cast("date"))
        for agg_fn in (min, max)
    )
    epoch_day = F.floor(parse_uptime(F.col("uptime")) / _SECONDS_PER_DAY)
    cohort_window = Window.partitionBy("pkgname", "first")
    return (
        filter_game_runs(runs, rules)
        .filter(all_not_null("aid", "pkgname") & epoch_day.between(*date_bounds))
        .groupBy("pkgname", "aid")
        .agg(F.collect_set(epoch_day.cast("int")).alias("days"))
        .withColumns({"first": F.array_min("days"), "last": F.array_max("days")})
        .withColumn("day", F.explode("days"))
        .groupBy("pkgname", "first", "day")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("day") == F.col("last")).alias("left"),
        )
        .select(
            "pkgname",
            F.date_from_unix_date("first").alias("cohort_day"),
            (F.col("day") - F.col("first")).alias("age"),
            F.sum("left").over(cohort_window).alias("cohort_users"),
            F.col("active").alias("active_users"),
            safe_divide("active", F.sum("left").over(cohort_window)).alias("retention"),
            F.sum("left")
            .over(cohort_window.orderBy(F.desc("day")))
            .alias("remaining_users"),
        )
    )


def game_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each game's daily cohorts of new players."""
    return build_retention_cohorts(Inputs(spark, data_dir).runs)
