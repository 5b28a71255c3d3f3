"""Directed game-to-game transitions for cross-promotion, as the co-usage score is symmetric."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.operators.cousage import PAIR_COLUMNS, CoUsage
from coplay.operators.groups import symmetrize_pairs
from coplay.operators.ordering import top_per_key
from coplay.operators.pairs import run_pairs
from coplay.rules import LIST_LENGTH, SESSION_GAP
from coplay.sources.inputs import Inputs


def rank_follow_ups(
    usage: CoUsage, max_gap: int = SESSION_GAP, limit: int = LIST_LENGTH
) -> DataFrame:
    """For each game ``pkg1``, rank the other games ``pkg2`` run soon after it by active user count.

    Returns:
        ``pkg1``, ``pkg2``, the ``users`` who ran ``pkg2`` at most ``max_gap`` after ``pkg1``, the
        ``reverse_users`` who did the opposite, and the rank ``rn``. Simultaneous runs are ignored.
    """
    first_is_earlier = F.col("first.uptime") < F.col("second.uptime")
    is_forward = (F.col("first.app") == F.col("app1")) == first_is_earlier
    transitions = (
        run_pairs(usage.pair_load.partition(usage.histories, ["user"]))
        .filter((F.col("app1") != F.col("app2")) & F.col("gap").between(1, max_gap))
        .groupBy("user", "app1", "app2")
        .agg(
            F.bool_or(is_forward).alias("forward"),
            F.bool_or(~is_forward).alias("backward"),
        )
        .groupBy("app1", "app2")
        .agg(
            F.count_if("forward").alias("users"),
            F.count_if("backward").alias("reverse_users"),
        )
    )
    directed = symmetrize_pairs(
        usage.games.describe(transitions), PAIR_COLUMNS | {"users": "reverse_users"}
    )
    observed = directed.filter(F.col("users") > 0)
    top_transitions = top_per_key(observed, ["app1"], [F.desc("users"), "pkg2"], limit)
    return top_transitions.select("pkg1", "pkg2", "users", "reverse_users", "rn")


def game_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top transitions from each game, with user counts in both directions."""
    return rank_follow_ups(CoUsage.of(Inputs(spark, data_dir, dated=False).runs))
