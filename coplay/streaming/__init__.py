"""Results maintained incrementally from file streams.

Late data is always processed, so no stream has a watermark. Each micro-batch is merged into
a :class:`~coplay.sources.keyed_table.KeyedTable`, whose commit records the batch ID. After a
restart, Spark replays the last batch, and any table that has already committed it skips it.
"""

from coplay.streaming.clicks import stream_click_show_match
from coplay.streaming.cousage import (
    stream_game_neighbors,
    stream_game_popularity,
    stream_pair_sums,
)
from coplay.streaming.membership import stream_audience_membership
from coplay.streaming.rates import stream_audience_rates, stream_hourly_offer_rates
from coplay.streaming.sessions import stream_play_sessions

__all__ = [
    "stream_audience_membership",
    "stream_audience_rates",
    "stream_click_show_match",
    "stream_game_neighbors",
    "stream_game_popularity",
    "stream_hourly_offer_rates",
    "stream_pair_sums",
    "stream_play_sessions",
]
