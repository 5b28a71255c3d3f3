"""Game recommendations from learned preference clusters.

Games are clustered by their embeddings, with the cluster id in the ``taste`` column. A user is a
mixture of their games' clusters, and a cluster is a distribution over the games its users play. A
game's score is the maximum over the user's clusters of the probability of picking it through that
cluster. A user's top games are therefore among the top games of their own clusters, and can be
computed exactly without scoring the whole catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.models.embeddings import embed_games
from coplay.models.outcome import ModelResult, finalize_result, model_job
from coplay.operators.baskets import Baskets
from coplay.operators.lookups import broadcast_if_small, broadcast_if_within_limit
from coplay.operators.ordering import top_per_key
from coplay.operators.tasks import SizeEstimate
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import replace_table
from coplay.sources.workspace import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
)

# Every user gets a small weight on a global popularity cluster, which pads short lists.
GENERAL_TASTE, GENERAL_WEIGHT = -1, 0.0625

# The favourites table scales with the number of clusters, not with log volume. Up to this size it
# is broadcast regardless of Spark's threshold, so scoring does not reshuffle the user mixtures.
MAX_FAVOURITES_BYTES = 64 * 2**20


@dataclass(frozen=True)
class PreferenceModel:
    """The learned preference clusters, stored as two tables.

    Attributes:
        games: ``pkgname`` and its cluster id ``taste``.
        favourites: The top ``pkgname`` values per ``taste``, with their probability ``chance`` and
            rank ``rn``.
    """

    games: DataFrame
    favourites: DataFrame

    @classmethod
    def fit(cls, baskets: Baskets, tastes: int, list_length: int) -> PreferenceModel:
        """Fit ``tastes`` clusters on the baskets, keeping the top ``list_length`` games of each."""
        game_clusters = materialize(_cluster_games(baskets, tastes), "tastes")
        weighted_plays = (
            _compute_mixture_weights(baskets, game_clusters)
            .select("taste", "weight", F.explode("basket").alias("app"))
            .groupBy("taste", "app")
            .agg(F.sum("weight").alias("plays"))
        )
        plays = materialize(baskets.apps.name(weighted_plays), "plays")
        favourites = (
            top_per_key(plays, ["taste"], [F.desc("plays"), "pkgname"], list_length)
            .join(
                plays.groupBy("taste").agg(F.sum("plays").alias("all_plays")), "taste"
            )
            .select(
                "taste",
                "rn",
                "pkgname",
                (F.col("plays") / F.col("all_plays")).alias("chance"),
            )
        )
        return cls(game_clusters, favourites)

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        replace_table(self.games, f"{path}/games", file_format="parquet")
        replace_table(self.favourites, f"{path}/favourites", file_format="parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreferenceModel:
        """Load a saved model."""
        return cls(
            spark.read.parquet(f"{path}/games"),
            spark.read.parquet(f"{path}/favourites"),
        )

    def recommend(self, baskets: Baskets, limit: int) -> DataFrame:
        """Return ``aid``, ``rn``, ``pkgname`` and ``score`` for each user's top unplayed games."""
        is_played = F.array_contains("basket", F.col("app")).eqNullSafe(True)
        within_rank_cutoff = F.col("rn") <= F.size("basket") + limit
        scores = (
            _compute_mixture_weights(baskets, self.games, limit)
            .join(
                broadcast_if_within_limit(
                    self._favourites_as_ids(baskets), MAX_FAVOURITES_BYTES
                ),
                "taste",
            )
            .filter(within_rank_cutoff & ~is_played)
            .groupBy("aid", "pkgname")
            .agg(F.max(F.col("weight") * F.col("chance")).alias("score"))
        )
        top_games = top_per_key(scores, ["aid"], [F.desc("score"), "pkgname"], limit)
        return top_games.select("aid", "rn", "pkgname", "score")

    def most_popular(self, baskets: Baskets, limit: int) -> DataFrame:
        """Return the popularity baseline: per ``aid``, the unplayed games with the most users."""
        popular_games = self._favourites_as_ids(baskets).filter(
            F.col("taste") == GENERAL_TASTE
        )
        popular_ids = [
            row.app for row in popular_games.dropna().orderBy("rn").collect()
        ]
        unplayed = F.array_except(F.lit(popular_ids).cast("array<bigint>"), "basket")
        top_games = baskets.users.select(
            "aid", F.explode(F.slice(unplayed, 1, limit)).alias("app")
        )
        return baskets.apps.name(top_games).select("aid", "pkgname")

    def _favourites_as_ids(self, baskets: Baskets) -> DataFrame:
        """Materialize the favourites (a short list per cluster) with the baskets' ``app`` ids."""
        return materialize(
            self.favourites.join(baskets.apps.rows, "pkgname", "left"), "favourites"
        )


def _cluster_games(baskets: Baskets, tastes: int) -> DataFrame:
    """Cluster games by their embeddings, returning ``pkgname`` and the cluster id ``taste``."""
    embeddings, num_games = materialize_with_count(embed_games(baskets), "vectors")
    if num_games <= tastes:
        # One cluster per game matches k-means, but Spark ML fails on fewer points than clusters.
        cluster_id = F.monotonically_increasing_id().cast("int")
        return embeddings.coalesce(1).select("pkgname", cluster_id.alias("taste"))
    features_df = embeddings.select(
        "pkgname", array_to_vector("embedding").alias("features")
    )
    kmeans = KMeans(
        k=tastes, initMode="random", maxIter=8, seed=1, predictionCol="taste"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def _compute_mixture_weights(
    baskets: Baskets, game_clusters: DataFrame, num_unplayed: int = 0
) -> DataFrame:
    """Return one row per ``aid`` and ``taste``, with its ``weight`` and the user's ``basket``.

    Partitions are sized for each row to fan out to its basket plus ``num_unplayed`` more games.
    """
    app_clusters = materialize(
        baskets.apps.rows.join(game_clusters, "pkgname").select("app", "taste"),
        "tastes",
    )
    # A basket of n games has at most n + 1 clusters, each fanning out to n + num_unplayed rows.
    size_estimate = SizeEstimate(
        made=2 * (baskets.apps.pairs + baskets.apps.members * (1 + num_unplayed))
    )
    user_apps = baskets.users.select("aid", F.explode("basket").alias("app"))
    users = (
        size_estimate.spread(
            user_apps.join(broadcast_if_small(app_clusters), "app", "left"), ["aid"]
        )
        .groupBy("aid")
        .agg(
            F.collect_list("app").alias("basket"),
            F.collect_list("taste").alias("tastes"),
        )
    )

    def to_component(cluster_id: Column) -> Column:
        share = 1 - F.size(F.array_remove("tastes", cluster_id)) / F.size("tastes")
        return F.struct(share.alias("weight"), cluster_id.alias("taste"))

    user_components = F.transform(F.array_distinct("tastes"), to_component)
    popularity_component = F.struct(
        F.lit(GENERAL_WEIGHT).alias("weight"), F.lit(GENERAL_TASTE).alias("taste")
    )
    mixture = F.array_append(user_components, popularity_component)
    return users.withColumn("mixture", mixture).select(
        "aid", "basket", F.inline_outer("mixture")
    )


@model_job
def recommend_by_taste(
    runs: DataFrame,
    installs: DataFrame,
    output_dir: str,
    limit: int = 10,
    rules: Rules = DEFAULT_RULES,
    tastes: int = 100,
) -> ModelResult:
    """Fit a model on the runs, save and reload it, and recommend games to every active user.

    Installs are used only for evaluation: the report counts the users who installed a recommended
    game, and those who installed one from the baseline of most popular unplayed games.

    Args:
        tastes: The number of game clusters, at least two and independent of catalogue size. More
            clusters give more specific lists, each based on fewer users. With fewer games than
            clusters, each game gets its own cluster.
    """
    spark = runs.sparkSession
    baskets = Baskets.of_runs(runs, rules)
    model_path = f"{output_dir}/model"
    PreferenceModel.fit(baskets, tastes, limit + rules.max_runs).save(model_path)
    model = PreferenceModel.load(spark, model_path)
    recommendations = materialize(model.recommend(baskets, limit), "recommended")
    installed = installs.select("aid", F.col("pkg").alias("pkgname"))

    def count_users_with_hits(predictions: DataFrame) -> int:
        hits = predictions.join(installed.distinct(), installed.columns, "left_semi")
        return hits.select("aid").distinct().count()

    metric_fns = {
        "users": baskets.users.count,
        "model_hits": lambda: count_users_with_hits(recommendations),
        "popularity_hits": lambda: count_users_with_hits(
            model.most_popular(baskets, limit)
        ),
    }
    report = dict(
        zip(metric_fns, run_concurrently(spark, *metric_fns.values()), strict=True)
    )
    return finalize_result(recommendations, report, output_dir)


def learned_game_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed games per active user, using a model trained on all users' runs."""
    inputs = Inputs(spark, data_dir, dated=False)
    return recommend_by_taste(
        inputs.runs, inputs.installs, create_scratch_folder(spark, "model")
    ).rows
