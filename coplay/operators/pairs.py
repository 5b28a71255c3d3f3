"""Build weighted run pairs from user histories and aggregate them per pair of games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.measures import activity_weight, proximity_weight
from coplay.functions.uptime import uptime_gap
from coplay.operators.groups import explode_member_pairs
from coplay.operators.lookups import filter_by_keys


def run_pairs(histories: DataFrame) -> DataFrame:
    """Return one row per run pair in a ``history``; the activity band caps this at 1,176 per user.

    Adds the two runs (``first``, ``second``), their games ``app1`` <= ``app2``, ``gap``,
    ``proximity`` and ``contribution``. The other columns of ``histories`` are kept.
    """
    app_cols = ("first.app", "second.app")
    pairs = explode_member_pairs(_with_activity_weight(histories), "history")
    return _with_pair_weights(pairs, F.least(*app_cols), F.greatest(*app_cols))


def build_anchored_run_pairs(histories: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return run pairs involving ``anchors`` (a column of games), with the anchor as ``app1``.

    Only an anchor's runs are expanded, so computing the neighbours of a few games is much cheaper
    than computing them for all games. A pair of two different anchors appears under both.
    """
    anchor = F.col("first.app")
    neighbor = F.col("second.app")
    first_run = F.posexplode_outer("history").alias("_first_place", "first")
    pairs = (
        filter_by_keys(
            _with_activity_weight(histories).select("*", first_run),
            "first.app",
            anchors,
        )
        .select("*", F.posexplode("history").alias("_second_place", "second"))
        .filter((anchor != neighbor) | (F.col("_first_place") < F.col("_second_place")))
        .drop("history", "_first_place", "_second_place")
    )
    return _with_pair_weights(pairs, anchor, neighbor)


def count_run_pairs(histories: DataFrame) -> int:
    """Count the run pairs in the histories without exploding them."""
    run_count = F.size("history").cast("bigint")
    return (histories.agg(F.sum(run_count * (run_count - 1))).first()[0] or 0) // 2


def aggregate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the count ``row_pairs`` and total weight ``pair_sum`` per (``app1``, ``app2``)."""
    return pairs.groupBy("app1", "app2").agg(
        F.count("*").alias("row_pairs"), F.sum("contribution").alias("pair_sum")
    )


def aggregate_pairs_with_user_stats(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`aggregate_pairs` for any keys, adding the ``users`` count and ``top_user_share``.

    If the histories were partitioned by ``user``, the per-user aggregation needs no shuffle.
    """
    per_user = pairs.groupBy("user", *keys).agg(
        F.count("*").alias("pairs"), F.sum("contribution").alias("total")
    )
    return per_user.groupBy(*keys).agg(
        F.sum("pairs").alias("row_pairs"),
        F.count("*").alias("users"),
        F.sum("total").alias("pair_sum"),
        (F.max("total") / F.sum("total")).alias("top_user_share"),
    )


def _with_activity_weight(histories: DataFrame) -> DataFrame:
    return histories.withColumn("damping", activity_weight(F.size("history")))


def _with_pair_weights(pairs: DataFrame, app1: Column, app2: Column) -> DataFrame:
    gap = uptime_gap(F.col("first.uptime"), F.col("second.uptime"))
    proximity = proximity_weight(gap)
    weights = {
        "gap": gap,
        "proximity": proximity,
        "contribution": F.col("damping") * proximity,
    }
    return pairs.withColumns({"app1": app1, "app2": app2, **weights})
