"""Intermediate ranking tables for tracing how each score was computed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coplay.operators.activity import (
    filter_game_runs,
    is_active,
    get_light_users,
    build_valid_histories,
    compute_user_activity,
)
from coplay.operators.cousage import CoUsage
from coplay.operators.groups import swap_pair_columns
from coplay.operators.ordering import with_running_aggregates
from coplay.operators.pairs import run_pairs, aggregate_pairs_with_user_stats
from coplay.operators.skew import per_key
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs


def build_ordered_histories(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each active user's valid runs in time order, with ``runs`` and ``games`` counts."""
    history = F.transform(
        F.sort_array("history"),
        lambda run: F.struct(
            run["app"].alias("pkgname"), run["uptime"].alias("uptime")
        ),
    )
    return (
        build_valid_histories(get_light_users(runs, rules), rules)
        .filter(F.size("history") > 0)
        .select(
            "aid",
            history.alias("history"),
            F.size("history").alias("runs"),
            F.size(F.array_distinct("history.app")).alias("games"),
        )
    )


def compute_pair_volume(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the pairs that users with ``n`` game runs generate, or would if they were ``in_band``.

    ``running_pairs`` is the cumulative count: the job's cost with the limit just above ``n``.
    Pairs are counted without being generated. A shared id with billions of runs overflows a
    bigint; such counts are null.
    """
    usable_rows = F.col("usable_rows").cast("decimal(18,0)")
    histogram = (
        compute_user_activity(runs.filter(F.col("aid").isNotNull()), rules)
        .groupBy(F.col("game_rows").alias("n"))
        .agg(
            F.count("*").alias("users"),
            F.sum(usable_rows * (usable_rows - 1)).alias("ordered_pairs"),
        )
    )
    return with_running_aggregates(
        histogram, [], ["n"], sums={"so_far": F.col("ordered_pairs")}
    ).select(
        "n",
        "users",
        (F.col("ordered_pairs") / 2).try_cast("bigint").alias("row_pairs"),
        (F.col("so_far") / 2).try_cast("bigint").alias("running_pairs"),
        is_active(F.col("n"), rules).alias("in_band"),
    )


def compute_popularity_breakdown(
    runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each game's popularity ``num``, contributing ``users`` and excluded ``heavy_rows``."""

    def with_user_total(df: DataFrame, hot: bool) -> DataFrame:
        run_counts = df.groupBy("aid", "pkgname").count()
        if hot:
            return run_counts.join(
                df.groupBy("aid").count().toDF("aid", "total"), "aid", "left"
            )
        return run_counts.withColumn(
            "total", F.sum("count").over(Window.partitionBy("aid"))
        )

    is_included = F.col("aid").isNull() | (F.col("total") <= rules.max_runs)
    return (
        per_key(
            filter_game_runs(runs, rules).select("aid", "pkgname"),
            ["aid"],
            with_user_total,
        )
        .groupBy("pkgname")
        .agg(
            F.sum(F.when(is_included, F.col("count"))).alias("num"),
            F.count(F.when(is_included, F.col("aid"))).alias("users"),
            F.sum(F.when(is_included, 0).otherwise(F.col("count"))).alias("heavy_rows"),
        )
        .filter(F.col("num") > 0)
    )


def explain_scores(usage: CoUsage) -> DataFrame:
    """Return each pair's score (``value``), its components and its top contributor's share."""
    histories = usage.pair_load.partition(usage.histories, ["user"])
    pair_sums = aggregate_pairs_with_user_stats(run_pairs(histories), ["app1", "app2"])
    needs_swap = F.col("pkg1") > F.col("pkg2")
    canonical_pairs = swap_pair_columns(
        usage.score(pair_sums), {"pkg1": "pkg2", "num1": "num2"}, needs_swap
    )
    return canonical_pairs.select(
        "pkg1",
        "pkg2",
        "row_pairs",
        "users",
        "pair_sum",
        "num1",
        "num2",
        "value",
        "top_user_share",
    )


def user_game_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's game activity: pairing eligibility, weight and heavy-user status."""
    return compute_user_activity(Inputs(spark, data_dir, dated=False).runs)


def user_game_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's game runs as a time-ordered array."""
    return build_ordered_histories(Inputs(spark, data_dir, dated=False).runs)


def user_pair_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's run pairs with their contributions to the game pair scores."""
    histories = build_valid_histories(
        get_light_users(Inputs(spark, data_dir, dated=False).runs)
    )
    pairs = run_pairs(histories).withColumnsRenamed({"app1": "pkg1", "app2": "pkg2"})
    return pairs.select("aid", "pkg1", "pkg2", "proximity", "contribution")


def pair_volume_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs per activity level, for sizing the job and tuning the per-user run limit."""
    return compute_pair_volume(Inputs(spark, data_dir, dated=False).runs)


def game_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's runs, excluding heavy users, as used in the popularity penalty."""
    return compute_popularity_breakdown(Inputs(spark, data_dir, dated=False).runs)


def scored_game_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each pair's score to help identify scores driven by very few users."""
    return explain_scores(CoUsage.of(Inputs(spark, data_dir, dated=False).runs))
