"""Approximate queries that use sketches, sampling and pruning to cut cost within a stated error."""

from coplay.plans.estimates.distinct_users import (
    approx_offer_reach,
    approx_rolling_players,
)
from coplay.plans.estimates.pairs import (
    approx_top_neighbors,
    approx_uptime_gap_quantiles,
)
from coplay.plans.estimates.shared_players import approx_shared_player_pairs

__all__ = [
    "approx_offer_reach",
    "approx_rolling_players",
    "approx_shared_player_pairs",
    "approx_top_neighbors",
    "approx_uptime_gap_quantiles",
]
