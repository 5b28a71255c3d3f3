"""ML alternatives to the rule-based jobs. Each model writes its artifacts and reports metrics."""

from coplay.models.categories import app_category_model
from coplay.models.devices import abnormal_device_scores
from coplay.models.embeddings import game_embeddings
from coplay.models.lookalike import lookalike_audience
from coplay.models.recommendations import learned_game_recommendations
from coplay.models.response import click_model, conversion_model
from coplay.models.segments import player_segments

__all__ = [
    "abnormal_device_scores",
    "app_category_model",
    "click_model",
    "conversion_model",
    "game_embeddings",
    "learned_game_recommendations",
    "lookalike_audience",
    "player_segments",
]
