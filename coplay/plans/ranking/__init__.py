"""Related-game ranking: the main job, its intermediate tables and quality diagnostics."""

from coplay.plans.ranking.bundles import game_bundle_rules
from coplay.plans.ranking.diagnostics import (
    activity_limit_sweep,
    neighbor_drift,
    neighbor_exposure,
    next_install_backtest,
)
from coplay.plans.ranking.evidence import (
    game_popularity,
    pair_volume_by_activity,
    scored_game_pairs,
    user_game_activity,
    user_game_histories,
    user_pair_contributions,
)
from coplay.plans.ranking.follow_ups import game_follow_ups
from coplay.plans.ranking.job import neighbor_ranking_job
from coplay.plans.ranking.related import (
    category_affinity,
    coinstall_neighbors,
    top_game_neighbors,
    user_game_recommendations,
)
from coplay.plans.ranking.retention import game_retention_cohorts

__all__ = [
    "activity_limit_sweep",
    "category_affinity",
    "coinstall_neighbors",
    "game_bundle_rules",
    "game_follow_ups",
    "game_popularity",
    "game_retention_cohorts",
    "neighbor_drift",
    "neighbor_exposure",
    "neighbor_ranking_job",
    "next_install_backtest",
    "pair_volume_by_activity",
    "scored_game_pairs",
    "top_game_neighbors",
    "user_game_activity",
    "user_game_histories",
    "user_game_recommendations",
    "user_pair_contributions",
]
