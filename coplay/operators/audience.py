"""Build audiences of users who installed the neighbours of advertised apps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.measures import assign_wave
from coplay.functions.nulls import all_not_null
from coplay.operators.cousage import CoUsage
from coplay.operators.lookups import broadcast_offers, filter_by_keys
from coplay.rules import DEFAULT_RULES, WIDEST_WAVE, Rules
from coplay.sources.workspace import materialize


def distinct_offers(offers: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``pkg`` values of the offers."""
    return offers.filter(all_not_null("pkg")).select("pkg").distinct()


def to_neighbor_lists(ranking: DataFrame) -> DataFrame:
    """Rename ranking columns to the list schema: ``pkg`` has ``neighbor`` at rank ``rn``."""
    return ranking.withColumnsRenamed({"pkg1name": "pkg", "pkg2name": "neighbor"})


def offer_lists(
    runs: DataFrame,
    offers: DataFrame,
    depth: int = WIDEST_WAVE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Materialize each offer's top ``depth`` ranks: ``pkg``, ``neighbor``, ``value``, ``rn``."""
    ranking = CoUsage.of(runs, rules).top(depth, offers.select("pkg"))
    return materialize(to_neighbor_lists(ranking), "offer-lists")


def select_lists(
    lists: DataFrame, offers: DataFrame, depth: int = WIDEST_WAVE
) -> DataFrame:
    """Like :func:`offer_lists`, but filter the precomputed neighbour lists of all games."""
    top_neighbors = filter_by_keys(
        lists.filter(F.col("rn") <= depth), "pkg", offers.select("pkg")
    )
    return materialize(top_neighbors, "offer-lists")


def get_seed_games(lists: DataFrame) -> DataFrame:
    """Return each listed neighbour as ``pkg``, with its best rank ``rn`` across all offers."""
    return lists.groupBy(F.col("neighbor").alias("pkg")).agg(F.min("rn").alias("rn"))


def audience(installs: DataFrame, lists: DataFrame) -> DataFrame:
    """Return ``aid``, ``best_rn`` and the narrowest ``wave`` of users who installed a seed game.

    Wave k consists of the rows with ``best_rn`` <= k, so one scan of the installs covers all waves.
    Installs without a device id produce one row with a null ``aid``, which no join matches.
    """
    return (
        installs.join(broadcast_offers(get_seed_games(lists)), "pkg")
        .groupBy("aid")
        .agg(F.min("rn").alias("best_rn"))
        .withColumn("wave", assign_wave(F.col("best_rn")))
    )


def filter_listed_installs(installs: DataFrame, lists: DataFrame) -> DataFrame:
    """Return seed game installs as non-null ``aid`` and ``neighbor``, keeping duplicates."""
    valid = installs.filter(F.col("aid").isNotNull()).select(
        "aid", F.col("pkg").alias("neighbor")
    )
    return filter_by_keys(valid, "neighbor", lists.select("neighbor"))


def get_installed_seeds(installs: DataFrame, lists: DataFrame) -> DataFrame:
    """Collect the set ``held`` of installed seeds per non-null ``aid``, bounded by the lists."""
    seed_set = F.collect_set("neighbor").alias("held")
    return filter_listed_installs(installs, lists).groupBy("aid").agg(seed_set)


def join_installs_to_lists(installs: DataFrame, lists: DataFrame) -> DataFrame:
    """Return ``rn`` and ``value`` per non-null ``aid``, offer ``pkg`` and installed ``neighbor``.

    The installs are shuffled by user before they fan out to the offers, so grouping the matches
    by user and offer needs no further shuffle.
    """
    entries = lists.groupBy("pkg", "neighbor").agg(
        F.min("rn").alias("rn"), F.max("value").alias("value")
    )
    seeds = get_installed_seeds(installs, lists).select(
        "aid", F.explode("held").alias("neighbor")
    )
    return seeds.join(broadcast_offers(entries), "neighbor")


def build_offer_audiences(installs: DataFrame, lists: DataFrame) -> DataFrame:
    """Return each offer's audience as distinct matching (``pkg``, ``aid``) rows."""
    return join_installs_to_lists(installs, lists).select("pkg", "aid").distinct()
