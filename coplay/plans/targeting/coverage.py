"""Diagnostics and cold-start fallback seeds for offers with poor ranking coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.operators.activity import is_game, get_light_users, build_valid_histories
from coplay.operators.audience import to_neighbor_lists, distinct_offers
from coplay.operators.categories import get_primary_categories
from coplay.operators.cousage import CoUsage
from coplay.operators.lookups import filter_by_keys
from coplay.operators.ordering import top_per_key
from coplay.operators.pairs import build_anchored_run_pairs
from coplay.operators.rates import (
    RATES,
    AdLogs,
    union_ad_events,
    observed_rate,
    sum_event_counts,
)
from coplay.plans.lists import load_neighbors
from coplay.rules import DEFAULT_RULES, WIDEST_WAVE, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize

# Sources of seed list entries, in priority order.
SEED_SOURCES = ["similar", "category", "popular"]


def audit_offers(
    runs: DataFrame,
    offers: DataFrame,
    ads: AdLogs,
    rules: Rules = DEFAULT_RULES,
    ranking: DataFrame | None = None,
) -> DataFrame:
    """Report each offer's seed list coverage status and which rate reports include it.

    If a precomputed ``ranking`` is provided, the runs are only counted, not shuffled.
    """
    if ranking is None:
        pairs = build_anchored_run_pairs(
            build_valid_histories(get_light_users(runs, rules), rules), offers
        )
    else:
        ranked_pairs = ranking.select("pkg1name", "pkg2name").toDF("app1", "app2")
        pairs = filter_by_keys(ranked_pairs, "app1", offers)
    listing_counts = offers.dropna().groupBy("pkg").agg(F.count("*").alias("listings"))
    run_counts = (
        filter_by_keys(runs, "pkgname", offers)
        .groupBy(F.col("pkgname").alias("pkg"))
        .agg(F.count("*").alias("runs"), F.count_if(is_game(rules)).alias("game_rows"))
    )
    neighbor_counts = (
        pairs.filter(F.col("app1") != F.col("app2"))
        .groupBy(F.col("app1").alias("pkg"))
        .agg(F.count_distinct("app2").alias("neighbors"))
    )
    status = (
        F.when(F.col("runs") == 0, "never_run")
        .when(F.col("game_rows") == 0, "not_a_game")
        .when(F.col("neighbors") == 0, "isolated")
        .when(F.col("neighbors") < WIDEST_WAVE, "short_list")
        .otherwise("ok")
    )
    report_flags = [
        observed_rate(name).isNotNull().alias(f"in_{name}_report") for name in RATES
    ]
    return (
        listing_counts.join(run_counts, "pkg", "left")
        .join(neighbor_counts, "pkg", "left")
        .join(
            union_ad_events(ads, offers).groupBy("pkg").agg(*sum_event_counts()),
            "pkg",
            "left",
        )
        .fillna(0)
        .withColumn("status", status)
        .select(
            "pkg", "listings", "runs", "game_rows", "neighbors", "status", *report_flags
        )
    )


def fill_seed_lists(
    runs: DataFrame,
    offers: DataFrame,
    length: int = WIDEST_WAVE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fill seed lists with related games, then popular games by category, then overall."""
    usage, categories = run_concurrently(
        runs.sparkSession,
        lambda: CoUsage.of(runs, rules),
        lambda: materialize(get_primary_categories(runs), "categories"),
    )

    def assign_pools(apps: DataFrame) -> DataFrame:
        """Assign each app to its category pool (tier 1), if any, and the global pool (tier 2)."""
        pools = F.create_map(F.lit(1), "gp", F.lit(2), F.lit(""))
        categorized = apps.join(categories, "pkgname", "left")
        return categorized.select(
            *apps.columns, F.explode(pools).alias("tier", "pool")
        ).dropna()

    # Entries dropped as duplicates are already in the seed list, so each pool needs only one
    # extra row, in case it contains the offer itself.
    popular_games = top_per_key(
        assign_pools(usage.popularity),
        ["tier", "pool"],
        [F.desc("num"), "pkgname"],
        length + 1,
    )
    fallback_seeds = (
        assign_pools(distinct_offers(offers).toDF("pkgname"))
        .withColumnRenamed("pkgname", "pkg")
        .join(popular_games.withColumnRenamed("pkgname", "neighbor"), ["tier", "pool"])
        .filter(F.col("pkg") != F.col("neighbor"))
    )
    related_seeds = to_neighbor_lists(usage.related(length, offers)).withColumn(
        "tier", F.lit(0)
    )
    candidates = (
        related_seeds.unionByName(fallback_seeds, allowMissingColumns=True)
        .groupBy("pkg", "neighbor")
        .agg(F.min("tier").alias("tier"), F.min_by("rn", "tier").alias("place"))
    )
    source = F.lit(SEED_SOURCES)[F.col("tier")].alias("source")
    top_seeds = top_per_key(candidates, ["pkg"], ["tier", "place"], length)
    return top_seeds.select("pkg", "rn", "neighbor", source)


def offer_coverage_audit(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Report why an offer has no audience, or is missing or duplicated in the rate reports."""
    inputs = Inputs(spark, data_dir, dated=False)
    saved_ranking = load_neighbors(inputs, ranking).rows if ranking else None
    return audit_offers(inputs.runs, inputs.offers, inputs.ads(), ranking=saved_ranking)


def cold_offer_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full seed list for each offer, including cold-start offers with few or no players."""
    inputs = Inputs(spark, data_dir, dated=False)
    return fill_seed_lists(inputs.runs, inputs.offers)
