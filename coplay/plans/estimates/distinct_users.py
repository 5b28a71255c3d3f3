"""Approximate distinct user counts from HyperLogLog sketches, which unlike counts are mergeable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coplay.functions.nulls import all_not_null
from coplay.operators.activity import filter_game_runs
from coplay.operators.audience import distinct_offers, filter_listed_installs
from coplay.operators.days import get_load_dates
from coplay.plans.lists import load_seed_lists
from coplay.rules import DEFAULT_RULES, WAVES, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import overwrite_day_partitions
from coplay.sources.workspace import create_scratch_folder

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def _user_sketch() -> Column:
    """Aggregate ``aid`` into an HLL sketch, hashing first because sketches skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64("aid"), SKETCH_BITS).alias("sketch")


def estimate_reach(
    installs: DataFrame, seed_lists: DataFrame, offers: DataFrame
) -> DataFrame:
    """Estimate the distinct ``users`` in each offer's own audience for each wave.

    Installs are aggregated into one sketch per seed game, so user-level rows are never shuffled.
    """
    sketches = (
        filter_listed_installs(installs, seed_lists)
        .groupBy("neighbor")
        .agg(_user_sketch())
    )
    sketch_in_wave = F.when(F.col("rn") <= F.col("wave"), F.col("sketch"))
    return (
        distinct_offers(offers)
        .join(seed_lists.join(sketches, "neighbor"), "pkg", "left")
        .withColumn("wave", F.explode(F.lit(list(WAVES))))
        .groupBy("pkg", "wave")
        .agg(F.hll_sketch_estimate(F.hll_union_agg(sketch_in_wave)).alias("users"))
    )


def write_daily_player_sketches(
    runs: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write a run count and a player ``sketch`` per game for each load date in ``runs``.

    Existing partitions for other dates are preserved. Returns all stored summaries.
    """
    summaries = (
        filter_game_runs(runs, rules)
        .filter(all_not_null("aid", "pkgname"))
        .groupBy("pkgname", "dt")
        .agg(F.count("*").alias("runs"), _user_sketch())
    )
    return overwrite_day_partitions(
        summaries.hint("rebalance", "dt"), path, get_load_dates(runs)
    )


def estimate_players_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each game's distinct ``players`` over an inclusive date range."""
    summaries_in_range = summaries.filter(F.col("dt").between(start_date, end_date))
    player_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return summaries_in_range.groupBy("pkgname").agg(player_count.alias("players"))


def estimate_rolling_players(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct players over the trailing ``window_days`` for each game and date."""
    trailing_window = (
        Window.partitionBy("pkgname")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(1 - window_days, 0)
    )
    player_count = F.hll_sketch_estimate(
        F.hll_union_agg("sketch").over(trailing_window)
    )
    return summaries.select(
        "pkgname", "dt", "runs", player_count.alias(f"players_{window_days}d")
    )


def approx_offer_reach(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Estimate how many users each offer reaches in each wave, for quick campaign planning."""
    inputs = Inputs(spark, data_dir, dated=False)
    return estimate_reach(
        inputs.installs, load_seed_lists(inputs, ranking), inputs.offers
    )


def approx_rolling_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game's distinct players over a trailing seven-day window."""
    path = f"{create_scratch_folder(spark, 'players')}/daily_players"
    return estimate_rolling_players(
        write_daily_player_sketches(Inputs(spark, data_dir).runs, path)
    )
