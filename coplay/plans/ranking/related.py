"""Related-item rankings for games, categories and apps, and recommendations based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coplay.functions.measures import (
    affinity_score,
    rounded_score_desc,
    to_linear_affinity,
)
from coplay.operators.activity import (
    select_game_plays,
    filter_game_runs,
    get_light_users,
    build_valid_histories,
)
from coplay.operators.baskets import Baskets
from coplay.operators.cousage import CoUsage
from coplay.operators.ordering import top_per_key
from coplay.operators.pairs import run_pairs, aggregate_pairs_with_user_stats
from coplay.operators.skew import make_list_joiner, per_key, restore_partitioning
from coplay.rules import DEFAULT_RULES, LIST_LENGTH, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize


def score_categories(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score category pairs with the game affinity formula, excluding same-game pairs."""
    users = get_light_users(runs, rules, carry=["gp"]).toDF("user", "runs")
    anonymous_runs = filter_game_runs(runs, rules).filter(F.col("aid").isNull())
    run_categories = anonymous_runs.select("gp").union(
        users.select(F.explode("runs.gp"))
    )
    category_counts = run_categories.groupBy("gp").count()
    category_cols = ("first.gp", "second.gp")
    pairs = (
        run_pairs(build_valid_histories(users, rules))
        .filter(F.col("app1") != F.col("app2"))
        .withColumns(
            {"gp1": F.least(*category_cols), "gp2": F.greatest(*category_cols)}
        )
    )
    return (
        aggregate_pairs_with_user_stats(pairs, ["gp1", "gp2"])
        .join(category_counts.toDF("gp1", "num1"), "gp1")
        .join(category_counts.toDF("gp2", "num2"), "gp2")
        .withColumn(
            "value", affinity_score(F.col("pair_sum"), F.col("num1"), F.col("num2"))
        )
        .select("gp1", "gp2", "row_pairs", "users", "pair_sum", "value")
    )


def rank_coinstalls(
    installs: DataFrame, limit: int = LIST_LENGTH, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each app's nearest neighbors by the cosine similarity of their installer sets.

    The activity thresholds in ``rules`` apply to each user's distinct app count.
    """
    neighbors = Baskets.of_installs(installs, rules).closest(limit)
    return neighbors.select("pkg1", "pkg2", "shared", "cosine", "rn")


def recommend_related(
    runs: DataFrame, limit: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each user's top unplayed games, ranked by total affinity to the games they played.

    Each play is exploded into its twenty candidates only after partitioning by user, so the
    candidates are never shuffled. Only the top candidates are decoded to package names.
    """
    usage = CoUsage.of(runs, rules)
    plays = select_game_plays(runs, rules).select(
        "aid", usage.games.encode("pkgname").alias("source")
    )
    candidate_lists = materialize(_build_candidate_lists(usage), "pointers")
    list_length = LIST_LENGTH + 1
    join_candidates = make_list_joiner(plays, candidate_lists, "source", list_length)
    score_order = rounded_score_desc(F.col("score"), rules.rank_digits)
    score_rank = F.rank().over(Window.partitionBy("aid").orderBy(score_order))

    def recommend(user_plays: DataFrame, is_skewed: bool) -> DataFrame:
        top_candidates = (
            restore_partitioning(
                join_candidates(user_plays.distinct()), ["aid"], is_skewed
            )
            .select("aid", F.inline("pointers"))
            .groupBy("aid", "app")
            .agg(
                F.log10(F.sum("weight")).alias("score"),
                F.count("weight").alias("sources"),
                F.bool_or(F.col("weight").isNull()).alias("played"),
            )
            .filter(~F.col("played"))
            .withColumn("place", score_rank)
            .filter(F.col("place") <= limit)
        )
        return top_per_key(
            usage.games.name(top_candidates), ["aid"], [score_order, "pkgname"], limit
        )

    recommendations = per_key(plays, ["aid"], recommend, fan_out=list_length)
    return recommendations.select("aid", "rn", "pkgname", "score", "sources")


def _build_candidate_lists(usage: CoUsage) -> DataFrame:
    """Collect each ``source`` game's neighbors into a ``pointers`` array of (``app``, ``weight``).

    Each array also includes the source game with a null weight. This flags played games in the
    aggregation that scores the candidates, avoiding an anti join.
    """
    source = usage.games.encode("pkg1name")
    target = usage.games.encode("pkg2name")
    neighbor_entry = F.struct(
        target.alias("app"), to_linear_affinity(F.col("value")).alias("weight")
    )
    self_entry = F.struct(
        F.col("source").alias("app"), F.lit(None).cast("double").alias("weight")
    )
    grouped = usage.related().withColumn("source", source).groupBy("source")
    return grouped.agg(
        F.concat(F.collect_list(neighbor_entry), F.array(self_entry)).alias("pointers")
    )


def top_game_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's 20 nearest neighbors, excluding itself, for a related-games list."""
    return CoUsage.of(Inputs(spark, data_dir, dated=False).runs).related()


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-play affinity between game categories."""
    return score_categories(Inputs(spark, data_dir, dated=False).runs)


def coinstall_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related apps from co-installs, including non-game apps and apps with no runs."""
    return rank_coinstalls(Inputs(spark, data_dir, dated=False).installs)


def user_game_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed games per user from the neighbors of the games they play."""
    return recommend_related(Inputs(spark, data_dir, dated=False).runs)
