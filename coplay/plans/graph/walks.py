"""Multi-hop traversals of the neighbour graph: PageRank and shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coplay.functions.measures import rounded_score_desc, to_linear_affinity
from coplay.operators.audience import distinct_offers
from coplay.operators.graph import (
    encode_edge_ids,
    find_nearest_origins,
    personalized_pagerank,
    with_names,
)
from coplay.operators.lookups import broadcast_if_small, broadcast_offers
from coplay.operators.ordering import top_per_key
from coplay.plans.lists import load_neighbors
from coplay.rules import DEFAULT_RULES, WIDEST_WAVE, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import (
    leaves_only_result,
    materialize,
    materialize_with_count,
)

# Number of random walks batched as columns of one row, to amortize join and shuffle costs.
WALKS_PER_ROW = 16


def build_weighted_edges(neighbor_lists: DataFrame) -> DataFrame:
    """Convert neighbour lists to edges, with weights normalized per source node in ``share``."""
    weight = to_linear_affinity(F.col("value"))
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("pkg1name"))
    return neighbor_lists.select("pkg1name", "pkg2name", normalized_weight).toDF(
        "src", "dst", "share"
    )


def compute_pagerank(neighbor_lists: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every game with a neighbour. Scores sum to 1."""
    edges, nodes = encode_edge_ids(build_weighted_edges(neighbor_lists))
    games, num_games = materialize_with_count(
        edges.select(F.col("src").alias("node")).distinct(), "games"
    )
    initial_scores = games.withColumn("score", F.lit(1 / max(num_games, 1)))
    scores = personalized_pagerank(edges, initial_scores, ["score"], iterations)
    return with_names(scores, nodes).select("pkgname", "score")


def compute_personalized_pagerank(
    neighbor_lists: DataFrame,
    offers: DataFrame,
    iterations: int = 10,
    limit: int = WIDEST_WAVE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each offer's top games by personalized PageRank, restarting walks at the offer."""
    edges, nodes = encode_edge_ids(
        build_weighted_edges(neighbor_lists), distinct_offers(offers)
    )
    origins = distinct_offers(offers).join(
        edges, nodes.encode("pkg") == F.col("src"), "left_semi"
    )
    indexed_origins = materialize(
        origins.withColumn("number", F.monotonically_increasing_id()), "walks"
    )
    walks = indexed_origins.select(
        "pkg",
        F.floor(F.col("number") / WALKS_PER_ROW).alias("team"),
        (F.col("number") % WALKS_PER_ROW).alias("lane"),
    )
    score_cols = {
        f"lane{i}": (F.col("lane") == i).cast("double") for i in range(WALKS_PER_ROW)
    }
    initial_scores = walks.withColumns(score_cols).select(
        "team", nodes.encode("pkg").alias("node"), *score_cols
    )
    scores = (
        personalized_pagerank(edges, initial_scores, list(score_cols), iterations)
        .select(
            "team", "node", F.posexplode(F.array(*score_cols)).alias("lane", "score")
        )
        .filter(F.col("score") > 0)
        .join(broadcast_offers(walks), ["team", "lane"])
        .filter(F.col("node") != nodes.encode("pkg"))
    )
    order_by = [rounded_score_desc(F.log10("score"), rules.rank_digits), "pkgname"]
    top_games = top_per_key(with_names(scores, nodes), ["pkg"], order_by, limit)
    return top_games.select("pkg", "rn", F.col("pkgname").alias("neighbor"), "score")


def compute_user_distances(
    neighbor_lists: DataFrame, installs: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compute each user's minimum ``hops`` from an offer ``pkg`` to one of their installed apps."""
    offers = distinct_offers(offers)
    edges, nodes = encode_edge_ids(
        neighbor_lists.select("pkg1name", "pkg2name").toDF("src", "dst"), offers
    )
    origins = offers.select(nodes.encode("pkg"), "pkg").toDF("node", "origin")
    reachable_apps = materialize(
        with_names(find_nearest_origins(edges, origins), nodes), "reached-apps"
    )
    return (
        installs.filter(F.col("aid").isNotNull())
        .join(broadcast_if_small(reachable_apps), F.col("pkg") == F.col("pkgname"))
        .groupBy("aid")
        .agg(F.min(F.struct("hops", F.col("origin").alias("pkg"))).alias("nearest"))
        .select("aid", "nearest.*")
    )


@leaves_only_result
def game_centrality(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Compute each game's centrality in the neighbour graph, to find hubs for cross-promotion."""
    return compute_pagerank(
        load_neighbors(Inputs(spark, data_dir, dated=False), ranking).related()
    )


@leaves_only_result
def offer_walk_neighbors(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Expand each offer's seed list with indirectly related games."""
    inputs = Inputs(spark, data_dir, dated=False)
    return compute_personalized_pagerank(
        load_neighbors(inputs, ranking).related(), inputs.offers
    )


@leaves_only_result
def offer_hop_audience(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Compute each user's hop distance from the nearest offer in the top-five neighbour graph."""
    inputs = Inputs(spark, data_dir, dated=False)
    neighbor_lists = load_neighbors(inputs, ranking).related(5)
    return compute_user_distances(neighbor_lists, inputs.installs, inputs.offers)
