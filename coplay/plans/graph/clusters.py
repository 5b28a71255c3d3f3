"""Clustering and community detection on the mutual nearest-neighbour graph of games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.operators.graph import (
    EDGE_COLUMNS,
    connected_components,
    encode_edge_ids,
    propagate_labels,
    with_names,
)
from coplay.operators.groups import symmetrize_pairs
from coplay.plans.lists import Neighbors, load_neighbors
from coplay.rules import LIST_LENGTH
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import leaves_only_result, materialize


def find_mutual_links(neighbor_lists: DataFrame) -> DataFrame:
    """Return edges (``src`` < ``dst``) between games that are in each other's neighbour lists."""
    name_cols = ("pkg1name", "pkg2name")
    grouped_pairs = neighbor_lists.groupBy(
        F.least(*name_cols).alias("src"), F.greatest(*name_cols).alias("dst")
    )
    return grouped_pairs.count().filter(F.col("count") == 2).drop("count")


def cluster_games(neighbors: Neighbors, top_k: int = 3) -> DataFrame:
    """Cluster games into the connected components of the mutual ``top_k`` neighbour graph."""
    edges = materialize(find_mutual_links(neighbors.related(top_k)), "links")
    degrees = (
        symmetrize_pairs(edges, EDGE_COLUMNS)
        .groupBy(F.col("src").alias("node"))
        .count()
    )
    games = materialize(
        neighbors.ranked_games()
        .toDF("node")
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            F.col("node").alias("pkgname"),
            F.coalesce("component", "node").alias("component"),
            F.zeroifnull("count").cast("int").alias("links"),
        ),
        "clusters",
    )
    clusters = games.groupBy("component").agg(
        F.min("pkgname").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    clustered_games = games.join(materialize(clusters, "sizes"), "component")
    return clustered_games.select("pkgname", "cluster_name", "cluster_size", "links")


def find_communities(
    neighbors: Neighbors, top_k: int = LIST_LENGTH, iterations: int = 10
) -> DataFrame:
    """Detect communities in the mutual ``top_k`` neighbour graph using label propagation."""
    edges, nodes = encode_edge_ids(
        find_mutual_links(neighbors.related(top_k)), neighbors.ranked_games()
    )
    initial_labels = nodes.rows.select("app", "pkgname").toDF("node", "label")
    labels = propagate_labels(initial_labels, edges, iterations)
    games = with_names(labels.toDF("node", "community"), nodes)
    community_sizes = games.groupBy("community").agg(
        F.count("*").alias("community_size")
    )
    games_with_sizes = games.join(materialize(community_sizes, "sizes"), "community")
    return games_with_sizes.select("pkgname", "community", "community_size")


@leaves_only_result
def game_clusters(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Find clusters of games connected by mutual nearest-neighbour edges."""
    return cluster_games(load_neighbors(Inputs(spark, data_dir, dated=False), ranking))


@leaves_only_result
def game_communities(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Find player-preference communities in the neighbour graph that store categories miss."""
    return find_communities(
        load_neighbors(Inputs(spark, data_dir, dated=False), ranking)
    )
