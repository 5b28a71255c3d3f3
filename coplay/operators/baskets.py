"""Baskets: the bounded set of apps of each user, regardless of when and how often."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.measures import cosine, rounded_score_desc
from coplay.functions.nulls import all_not_null
from coplay.operators.activity import filter_game_runs, is_active
from coplay.operators.apps import AppIndex, group_and_index_apps
from coplay.operators.cousage import PAIR_COLUMNS
from coplay.operators.groups import (
    symmetrize_pairs,
    collect_bounded_groups,
    explode_member_pairs,
)
from coplay.operators.ordering import top_per_key
from coplay.operators.skew import per_key
from coplay.operators.tasks import SizeEstimate
from coplay.rules import DEFAULT_RULES, LIST_LENGTH, Rules

COSINE_DIGITS = 9


@dataclass(frozen=True)
class Baskets:
    """The apps of the users in the activity band.

    Attributes:
        users: Stored rows of ``aid`` and ``basket``, a sorted and non-empty set of app ids.
        apps: The apps, each counted once per basket that holds it.
    """

    users: DataFrame
    apps: AppIndex

    @classmethod
    def of_runs(cls, runs: DataFrame, rules: Rules = DEFAULT_RULES) -> Baskets:
        """The named games of each active player. Runs without a name count towards the band."""

        def gather(encoded: DataFrame) -> DataFrame:
            known = encoded.filter(all_not_null("aid"))
            users = collect_bounded_groups(
                known, "aid", F.struct("app"), rules.max_runs, "runs"
            )
            basket = F.sort_array(F.array_distinct(F.array_compact("runs.app"))).alias(
                "basket"
            )
            active = users.filter(is_active(F.size("runs"), rules))
            return active.filter(F.array_max("runs.app").isNotNull()).select(
                "aid", basket
            )

        return cls(
            *group_and_index_apps(filter_game_runs(runs, rules), gather, "basket")
        )

    @classmethod
    def of_installs(cls, installs: DataFrame, rules: Rules = DEFAULT_RULES) -> Baskets:
        """The installed apps of each user whose number of different apps is in the band."""
        limit = rules.max_runs

        def as_sets(held: DataFrame, _hot: bool) -> DataFrame:
            return collect_bounded_groups(
                held.distinct(), "aid", F.col("app"), limit, "basket"
            )

        def gather(encoded: DataFrame) -> DataFrame:
            held = encoded.filter(all_not_null("aid", "pkgname")).select("aid", "app")
            users = per_key(held, ["aid"], as_sets)
            active = users.filter(is_active(F.size("basket"), rules))
            return active.withColumn("basket", F.sort_array("basket"))

        return cls(
            *group_and_index_apps(
                installs.withColumnRenamed("pkg", "pkgname"), gather, "basket"
            )
        )

    def closest(self, limit: int = LIST_LENGTH) -> DataFrame:
        """For each indexed app, the indexed apps that it shares most of its baskets with.

        Returns:
            Both ids (``app1``, ``app2``) and names (``pkg1``, ``pkg2``), the ``shared`` baskets,
            their ``cosine`` and its rank ``rn``.
        """
        shared = (
            explode_member_pairs(
                SizeEstimate(made=self.apps.pairs).spread(self.users.select("basket")),
                "basket",
            )
            .groupBy(F.col("first").alias("app1"), F.col("second").alias("app2"))
            .agg(F.count("*").alias("shared"))
        )
        closeness = cosine(F.col("shared"), F.col("num1"), F.col("num2"))
        scored = (
            self.apps.describe(shared)
            .withColumn("cosine", closeness)
            .drop("num1", "num2")
        )
        order = [rounded_score_desc(F.col("cosine"), COSINE_DIGITS), "pkg2"]
        return top_per_key(
            symmetrize_pairs(scored, PAIR_COLUMNS), ["app1"], order, limit
        )
