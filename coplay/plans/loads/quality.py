"""Profile the data quality of the raw logs before downstream jobs consume them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import argmax_by
from coplay.operators.activity import is_game
from coplay.operators.skew import per_key
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import AD_TABLES, Inputs

LOGS = ("app_runs", "device_installs", *AD_TABLES.values())

# Columns that uniquely identify a daily load.
LOAD_KEYS = ["source", "dt"]


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def _normalize_log(source: str, log: DataFrame) -> DataFrame:
    """Standardize the app column name to ``pkg`` and add the log name as ``source``."""
    return log.withColumnRenamed("pkgname", "pkg").withColumn("source", F.lit(source))


def _count_per_user(records: DataFrame, _hot: bool) -> DataFrame:
    record_counts = records.groupBy(*records.columns).count()
    return record_counts.groupBy(*LOAD_KEYS, "aid").agg(
        F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("repeats")
    )


def _key_profile_aggregates(key: str, label: str, distinct_alias: str) -> list[Column]:
    """Build null count, distinct count and hot key aggregates over the ``rows`` per ``key``."""
    key_col = F.col(key)
    return [
        _count_rows_where(key_col.isNull()).alias(f"null_{label}s"),
        F.count(key_col).alias(distinct_alias),
        argmax_by(key_col, F.col("rows")).alias(f"top_{label}"),
        F.max(F.when(key_col.isNotNull(), F.col("rows")).otherwise(0)).alias(
            f"top_{label}_rows"
        ),
    ]


def profile_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, duplicates, distinct users and apps, and hot keys per log and load date.

    Duplicate rows share a user, so a single shuffle by user finds both duplicates and hot users.
    """
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    records = reduce(
        union, (_normalize_log(source, log) for source, log in logs.items())
    )
    totals = [F.sum("rows").alias("row_count"), F.sum("repeats").alias("repeated_rows")]
    per_user = per_key(records, ["aid"], _count_per_user)
    user_stats = per_user.groupBy(*LOAD_KEYS).agg(
        *totals, *_key_profile_aggregates("aid", "aid", "users")
    )
    per_app = records.groupBy(*LOAD_KEYS, "pkg").agg(F.count("*").alias("rows"))
    app_stats = per_app.groupBy(*LOAD_KEYS).agg(
        *_key_profile_aggregates("pkg", "app", "apps")
    )
    count_cols = [
        "row_count",
        "null_aids",
        "null_apps",
        "repeated_rows",
        "users",
        "apps",
    ]
    hot_key_cols = ["top_aid", "top_aid_rows", "top_app", "top_app_rows"]
    return user_stats.join(app_stats, LOAD_KEYS).select(
        *LOAD_KEYS, *count_cols, *hot_key_cols
    )


def summarize_categories(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each app's most frequent and latest category, and run counts by game filter result."""
    category = F.col("gp")
    per_category = (
        runs.filter(F.col("pkgname").isNotNull())
        .groupBy("pkgname", "gp", "dt")
        .count()
        .groupBy("pkgname", "gp")
        .agg(
            F.sum("count").alias("rows"),
            F.unix_date(F.max("dt")).alias("last_day"),
            F.max_by("count", "dt").alias("last_rows"),
        )
    )
    return per_category.groupBy("pkgname").agg(
        argmax_by(category, F.col("rows")).alias("main_gp"),
        argmax_by(category, F.col("last_day"), F.col("last_rows")).alias("latest_gp"),
        F.count(category).alias("categories"),
        _count_rows_where(is_game(rules)).alias("game_rows"),
        _count_rows_where(~is_game(rules)).alias("other_rows"),
        _count_rows_where(category.isNull()).alias("unknown_rows"),
    )


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, duplicates and hot keys for each daily load of the five logs."""
    inputs = Inputs(spark, data_dir)
    return profile_logs({table: inputs.read(table) for table in LOGS})


def app_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one category per app and identify apps whose runs only partly pass the game filter."""
    return summarize_categories(Inputs(spark, data_dir).runs)
