"""Graph analysis of the neighbour lists: clustering, centrality and multi-hop offer expansion."""

from coplay.plans.graph.clusters import game_clusters, game_communities
from coplay.plans.graph.walks import (
    game_centrality,
    offer_hop_audience,
    offer_walk_neighbors,
)

__all__ = [
    "game_centrality",
    "game_clusters",
    "game_communities",
    "offer_hop_audience",
    "offer_walk_neighbors",
]
