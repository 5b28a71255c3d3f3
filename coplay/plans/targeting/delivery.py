"""Outputs for ad serving: a target list per offer and the top offers per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import (
    rounded_score_desc,
    to_linear_affinity,
    assign_wave,
)
from coplay.operators.audience import join_installs_to_lists
from coplay.operators.lookups import broadcast_offers
from coplay.operators.ordering import top_per_key
from coplay.plans.lists import load_seed_lists
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import replace_table
from coplay.sources.workspace import create_scratch_folder

TARGET_LIST_SCHEMA = (
    "pkg string, aid string, best_rn int, via string, matches int, wave int"
)


def find_prospects(installs: DataFrame, seed_lists: DataFrame) -> DataFrame:
    """Find users who installed a neighbor of an offer but not the offer itself.

    Returns:
        One row per ``pkg`` and ``aid``, aggregating the installed neighbors into ``best_rn``
        (best rank), ``matches`` (count) and ``score`` (log10 of the summed linear affinities).
    """
    # Add each offer to its own list at rank 0 so the same aggregation detects existing installers.
    self_entries = seed_lists.select(
        "pkg", F.col("pkg").alias("neighbor"), F.lit(0).alias("rn")
    )
    return (
        join_installs_to_lists(
            installs, seed_lists.unionByName(self_entries, allowMissingColumns=True)
        )
        .groupBy("pkg", "aid")
        .agg(
            F.min("rn").alias("best_rn"),
            F.count("*").cast("int").alias("matches"),
            F.log10(F.sum(to_linear_affinity(F.col("value")))).alias("score"),
        )
        .filter(F.col("best_rn") > 0)
    )


def _offer_partition_key(pkg: Column) -> Column:
    """Hash ``pkg`` for partitioning, as raw names may be empty, too long or differ only in case."""
    return F.md5(pkg)


def export_target_lists(
    installs: DataFrame, seed_lists: DataFrame, path: str
) -> DataFrame:
    """Overwrite all target lists at ``path``, partitioned by offer, and return the written rows."""
    seed_lookup = seed_lists.select(
        "pkg",
        F.col("rn").alias("best_rn"),
        F.col("neighbor").alias("via"),
        _offer_partition_key(F.col("pkg")).alias("offer_key"),
    )
    wave = assign_wave(F.col("best_rn")).alias("wave")
    targets = (
        find_prospects(installs, seed_lists)
        .join(broadcast_offers(seed_lookup), ["pkg", "best_rn"])
        .select("pkg", "aid", "best_rn", "via", "matches", wave, "offer_key")
    )
    return replace_table(targets, path, ["offer_key"], "parquet").drop("offer_key")


def read_target_list(spark: SparkSession, path: str, pkg: str) -> DataFrame:
    """Read one offer's exported target list, using partition pruning to skip the others."""
    targets = spark.read.schema(f"{TARGET_LIST_SCHEMA}, offer_key string").parquet(path)
    offer_filter = (F.col("offer_key") == _offer_partition_key(F.lit(pkg))) & (
        F.col("pkg") == pkg
    )
    return targets.filter(offer_filter).drop("offer_key")


def choose_offers(
    installs: DataFrame,
    seed_lists: DataFrame,
    limit: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each user's top ``limit`` offers by total affinity to their installed games."""
    sort_cols = [rounded_score_desc(F.col("score"), rules.rank_digits), "pkg"]
    top_offers = top_per_key(
        find_prospects(installs, seed_lists), ["aid"], sort_cols, limit
    )
    return top_offers.select("aid", "rn", "pkg", "score")


def offer_audience_export(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Export a target list for each offer, excluding users who already have the app."""
    inputs = Inputs(spark, data_dir, dated=False)
    path = f"{create_scratch_folder(spark, 'export')}/target_lists"
    return export_target_lists(inputs.installs, load_seed_lists(inputs, ranking), path)


def user_best_offers(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Return the three offers that best match each user's installed games."""
    inputs = Inputs(spark, data_dir, dated=False)
    return choose_offers(inputs.installs, load_seed_lists(inputs, ranking))
