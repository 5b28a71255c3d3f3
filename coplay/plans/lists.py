"""Neighbour lists for reports, read from a precomputed ranking or computed from the runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.operators.audience import to_neighbor_lists
from coplay.operators.cousage import RANKING_SCHEMA, CoUsage
from coplay.operators.lookups import filter_by_keys
from coplay.operators.ordering import top_per_key
from coplay.rules import DEFAULT_RULES, LIST_LENGTH, WIDEST_WAVE, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize


@dataclass(frozen=True)
class StoredRanking:
    """The ranking job's output, with the same neighbour list interface as :class:`CoUsage`."""

    rows: DataFrame

    def ranked_games(self) -> DataFrame:
        """Return the ``pkgname`` of every game that has a neighbour list."""
        return self.rows.filter(F.col("rn") == 1).select(
            F.col("pkg1name").alias("pkgname")
        )

    def top(self, limit: int, games: DataFrame | None = None) -> DataFrame:
        """Return rows up to rank ``limit``, optionally only for ``games`` (one column of names)."""
        top_rows = self.rows.filter(F.col("rn") <= limit)
        return (
            top_rows if games is None else filter_by_keys(top_rows, "pkg1name", games)
        )

    def related(
        self, limit: int = LIST_LENGTH, games: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`top`, but exclude self-pairs, which occupy at most two ranks per game."""
        non_self_pairs = self.top(limit + 2, games).filter(
            F.col("pkg1name") != F.col("pkg2name")
        )
        return top_per_key(non_self_pairs, ["pkg1name"], ["rn"], limit)


Neighbors = CoUsage | StoredRanking


def load_neighbors(
    inputs: Inputs, ranking: str | None, rules: Rules = DEFAULT_RULES
) -> Neighbors:
    """Read the ranking from the ``ranking`` directory, or compute it from the runs if None."""
    if ranking is None:
        return CoUsage.of(inputs.runs, rules)
    return StoredRanking(inputs.spark.read.schema(RANKING_SCHEMA).orc(ranking))


def load_seed_lists(
    inputs: Inputs,
    ranking: str | None,
    depth: int = WIDEST_WAVE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Materialize each offer's top ``depth`` ranks as ``pkg``, ``neighbor``, ``value``, ``rn``."""
    top_neighbors = load_neighbors(inputs, ranking, rules).top(depth, inputs.offers)
    return materialize(to_neighbor_lists(top_neighbors), "offer-lists")
