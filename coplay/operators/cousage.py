"""Rank each game's neighbours by co-usage affinity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.measures import affinity_score, rounded_score_desc
from coplay.operators.activity import (
    filter_game_runs,
    get_light_users,
    build_valid_histories,
)
from coplay.operators.apps import AppIndex, group_and_index_apps
from coplay.operators.groups import symmetrize_pairs
from coplay.operators.lookups import filter_by_keys
from coplay.operators.ordering import number_rows, top_per_key
from coplay.operators.pairs import build_anchored_run_pairs, aggregate_pairs, run_pairs
from coplay.operators.skew import per_key
from coplay.operators.tasks import SizeEstimate
from coplay.rules import DEFAULT_RULES, LIST_LENGTH, SELF_PAIR_COPIES, Rules
from coplay.sources.workspace import materialize

RANKING_SCHEMA = "pkg1name string, pkg2name string, value double, rn int"

# List length is bounded by the catalogue size. Up to this many games, each list fits in one task.
SMALL_CATALOGUE = 500_000

# The columns to swap when reversing a scored pair.
PAIR_COLUMNS = {"app1": "app2", "pkg1": "pkg2"}


def neighbor_sort_order(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return the neighbour sort order: rounded ``value`` descending, then the name ``pkg2``."""
    return [rounded_score_desc(F.col("value"), rules.rank_digits), F.col("pkg2")]


def to_ranking(ranked_pairs: DataFrame) -> DataFrame:
    """Project ranked pairs to ``RANKING_SCHEMA``."""
    return ranked_pairs.select(
        F.col("pkg1").alias("pkg1name"),
        F.col("pkg2").alias("pkg2name"),
        "value",
        F.col("rn").cast("int"),
    )


@dataclass(frozen=True)
class CoUsage:
    """Per-user runs and game popularity, from which any neighbour list can be computed.

    Attributes:
        users: A numeric ``user`` id and the ``runs`` of each non-heavy user, with games as ids.
        games: The game index. Popularity is the run count, excluding heavy users.
    """

    users: DataFrame
    games: AppIndex
    rules: Rules = DEFAULT_RULES

    @classmethod
    def of(
        cls, runs: DataFrame, rules: Rules = DEFAULT_RULES, flag: Column | None = None
    ) -> CoUsage:
        """Shuffle the runs by user once, and materialize the users and the games.

        Game runs that match ``flag`` are counted in the same pass, as ``games.flagged``.
        """

        def group_by_user(encoded: DataFrame) -> DataFrame:
            users = get_light_users(encoded, rules, "app")
            return users.select(F.monotonically_increasing_id().alias("user"), "runs")

        is_anonymous = F.col("aid").isNull()
        users, games = group_and_index_apps(
            filter_game_runs(runs, rules), group_by_user, "runs.app", is_anonymous, flag
        )
        return cls(users, games, rules)

    @property
    def histories(self) -> DataFrame:
        """The ``user`` id and valid ``history`` of each active user."""
        return build_valid_histories(self.users, self.rules)

    @property
    def pair_load(self) -> SizeEstimate:
        """The size estimate for exploding all ``histories`` into pairs."""
        return SizeEstimate(made=self.games.pairs)

    @property
    def popularity(self) -> DataFrame:
        """The ``pkgname`` and run count ``num`` of each named game with a qualifying run."""
        return self.games.rows.drop("app")

    def score(self, pair_sums: DataFrame) -> DataFrame:
        """Add names, popularities and the score ``value`` to pairs of ids with a ``pair_sum``."""
        affinity = affinity_score(F.col("pair_sum"), F.col("num1"), F.col("num2"))
        return self.games.describe(pair_sums).withColumn("value", affinity)

    def ranked_games(self) -> DataFrame:
        """Return the ``pkgname`` of each game with a neighbour list, even if only a self-pair."""
        multi_run_histories = self.histories.filter(F.size("history") > 1)
        games = multi_run_histories.select(
            F.explode("history.app").alias("app")
        ).distinct()
        return self.games.name(games).select("pkgname")

    def ranking(self) -> DataFrame:
        """Return every game's full neighbour list in ``RANKING_SCHEMA``."""

        def rank_pairs(pairs: DataFrame, is_hot: bool) -> DataFrame:
            order = neighbor_sort_order(self.rules)
            return to_ranking(number_rows(pairs, ["app1"], order, "rn", sliced=is_hot))

        pairs = self._directed_pairs(None, self.rules.self_pairs)
        if self.games.size <= SMALL_CATALOGUE:
            return rank_pairs(pairs, is_hot=False)
        return per_key(materialize(pairs, "scores"), ["app1"], rank_pairs)

    def top(self, limit: int, games: DataFrame | None = None) -> DataFrame:
        """Return :meth:`ranking` up to rank ``limit``, for all games or a column of names."""
        return self._top(limit, games, self.rules.self_pairs)

    def related(
        self, limit: int = LIST_LENGTH, games: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`top`, but drop self-pairs before ranking."""
        return self._top(limit, games, "drop")

    def _top(self, limit: int, games: DataFrame | None, self_pairs: str) -> DataFrame:
        pairs = self._directed_pairs(games, self_pairs)
        return to_ranking(
            top_per_key(pairs, ["app1"], neighbor_sort_order(self.rules), limit)
        )

    def _directed_pairs(self, games: DataFrame | None, self_pairs: str) -> DataFrame:
        self_copies = SELF_PAIR_COPIES[self_pairs]
        if games is None:
            histories = self.pair_load.spread(self.histories, ["user"])
            scored = self.score(aggregate_pairs(run_pairs(histories)))
            directed = symmetrize_pairs(scored, PAIR_COLUMNS, self_copies)
        else:
            anchors = games.toDF("pkgname").select(self.games.encode("pkgname"))
            scored = self.score(
                aggregate_pairs(build_anchored_run_pairs(self.histories, anchors))
            )
            num_copies = F.when(F.col("app1") == F.col("app2"), self_copies).otherwise(
                1
            )
            value = F.explode(F.array_repeat("value", num_copies))
            # Filter by name, as the id of a game with no runs could collide with another game's.
            directed = filter_by_keys(scored, "pkg1", games).withColumn("value", value)
        return directed.select("app1", "pkg1", "pkg2", "value")
