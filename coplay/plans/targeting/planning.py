"""Campaign planning: reach by rank cutoff, audience overlap and seed selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import safe_divide
from coplay.operators.audience import (
    get_installed_seeds,
    filter_listed_installs,
    get_seed_games,
)
from coplay.operators.days import in_window, get_latest_load_date
from coplay.operators.groups import explode_member_pairs
from coplay.operators.lookups import broadcast_offers
from coplay.plans.lists import load_seed_lists
from coplay.rules import WAVES, WIDEST_WAVE
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import literal_rows
from coplay.sources.workspace import materialize

# Number of greedy selection steps between checkpoints of the users not yet reached.
PICKS_PER_CHECKPOINT = 5


def compute_reach_curve(
    installs: DataFrame,
    seed_lists: DataFrame,
    depth: int = WIDEST_WAVE,
    lookback_days: int = 14,
) -> DataFrame:
    """Count seed games and reached users for each rank cutoff ``k`` up to ``depth``.

    ``users_14d`` (named after ``lookback_days``) uses only installs loaded in the lookback window.
    ``share`` is ``users`` as a fraction of all identified users with an install.
    """
    seeds = get_seed_games(seed_lists)
    recent_users_col = f"users_{lookback_days}d"
    is_recent = in_window(F.col("dt"), get_latest_load_date(installs), lookback_days)
    user_ranks = (
        installs.filter(F.col("aid").isNotNull())
        .join(broadcast_offers(seeds), "pkg", "left")
        .groupBy("aid")
        .agg(
            F.min("rn").alias("best"),
            F.min(F.when(is_recent, F.col("rn"))).alias("best_recent"),
        )
    )
    # Aggregate to one row per pair of ranks, so later steps do not scale with the user count.
    rank_counts = (
        user_ranks.groupBy("best", "best_recent")
        .count()
        .unionByName(seeds.groupBy("rn").count(), allowMissingColumns=True)
        .unionByName(
            literal_rows(seed_lists.sparkSession, [(0,)], "count bigint"), True
        )
    )
    k = F.col("k")
    metric_conditions = {
        "seed_games": F.col("rn") <= k,
        "users": F.col("best") <= k,
        "added_users": F.col("best") == k,
        recent_users_col: F.col("best_recent") <= k,
        "everyone": F.col("rn").isNull(),
    }
    agg_exprs = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    ]
    counts_by_cutoff = rank_counts.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.lit(depth)))
    )
    curve = counts_by_cutoff.groupBy("k").agg(*agg_exprs)
    return curve.withColumn("share", safe_divide("users", "everyone")).drop("everyone")


def compute_audience_overlap(installs: DataFrame, seed_lists: DataFrame) -> DataFrame:
    """Compute shared user counts and Jaccard similarity for pairs of offer audiences.

    Users are first aggregated by their set of offers, so offer pairs are generated once per
    distinct set rather than once per user.
    """
    offer_sets = materialize(
        filter_listed_installs(installs, seed_lists)
        .join(broadcast_offers(seed_lists), "neighbor")
        .groupBy("aid")
        .agg(F.sort_array(F.collect_set("pkg")).alias("offers"))
        .groupBy("offers")
        .count(),
        "offer-sets",
    )
    audience_sizes = (
        offer_sets.select(F.explode("offers").alias("pkg"), "count")
        .groupBy("pkg")
        .sum("count")
    )
    overlap_counts = (
        explode_member_pairs(offer_sets, "offers")
        .groupBy(F.col("first").alias("pkg1"), F.col("second").alias("pkg2"))
        .agg(F.sum("count").alias("shared"))
    )
    jaccard = F.col("shared") / (F.col("users1") + F.col("users2") - F.col("shared"))
    return (
        overlap_counts.join(audience_sizes.toDF("pkg1", "users1"), "pkg1")
        .join(audience_sizes.toDF("pkg2", "users2"), "pkg2")
        .select("pkg1", "pkg2", "users1", "users2", "shared", jaccard.alias("jaccard"))
    )


def pick_seeds(
    installs: DataFrame, seed_lists: DataFrame, max_seeds: int = 20
) -> DataFrame:
    """Select seed games by highest incremental reach (greedy maximum coverage).

    Each step runs one aggregation over the distinct seed sets installed by users not yet reached.
    """
    seed_sets = (
        get_installed_seeds(installs, seed_lists)
        .groupBy(F.sort_array("held").alias("held"))
        .count()
    )
    rows: list[tuple[int, str, int, int]] = []
    total_reach = 0
    for step in range(max_seeds):
        if step % PICKS_PER_CHECKPOINT == 0:
            seed_sets = materialize(seed_sets, "unreached")
        best_seed = (
            seed_sets.select(F.explode("held").alias("game"), "count")
            .groupBy("game")
            .agg(F.sum("count").alias("added"))
            .orderBy(F.desc("added"), "game")
            .first()
        )
        if best_seed is None:
            break
        total_reach += best_seed.added
        rows.append((step + 1, best_seed.game, best_seed.added, total_reach))
        seed_sets = seed_sets.filter(~F.array_contains("held", best_seed.game))
    schema = "pick int, pkgname string, added_users bigint, total_users bigint"
    return literal_rows(installs.sparkSession, rows, schema)


def audience_reach_curve(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Compute audience size per rank cutoff for the full install history and a 14-day lookback."""
    inputs = Inputs(spark, data_dir)
    return compute_reach_curve(inputs.installs, load_seed_lists(inputs, ranking))


def offer_audience_overlap(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Find offers whose narrowest-wave audiences overlap."""
    inputs = Inputs(spark, data_dir, dated=False)
    return compute_audience_overlap(
        inputs.installs, load_seed_lists(inputs, ranking, WAVES[0])
    )


def audience_greedy_seeds(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Greedily select up to 20 seed games to maximize combined audience reach."""
    inputs = Inputs(spark, data_dir, dated=False)
    return pick_seeds(inputs.installs, load_seed_lists(inputs, ranking))
