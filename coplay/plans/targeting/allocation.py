"""Allocation of users to competing offers by descending score, with an equal quota per offer.

A sequential greedy pass over the candidates cannot be distributed. However, users and offers rank
candidates in the same order, so the greedy result is the unique stable matching, which deferred
acceptance computes in parallel: each user proposes to their best available offer, and each
over-quota offer sets a cutoff that rejects all lower-priority candidates. Every iteration finalizes
at least one offer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import round_to_scaled_int
from coplay.operators.lookups import broadcast_offers
from coplay.operators.ordering import number_rows
from coplay.operators.skew import per_key
from coplay.plans.lists import load_seed_lists
from coplay.plans.targeting.delivery import find_prospects
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import (
    leaves_only_result,
    materialize,
    materialize_with_count,
)


def allocate_users(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign at most one offer to each user in ``candidates`` (``aid``, ``pkg``, ``score``).

    Candidates are ordered by descending rounded score, then offer, then user. One is accepted if
    its user is unassigned and its offer is below the quota of ``ceil(users / offers)``.

    Returns:
        One row per ``aid`` with the assigned ``pkg``, its ``score`` and ``choice``, its 1-based
        rank for that user. All three are null if all of the user's offers are at quota.
    """
    sort_key = F.struct(
        (-round_to_scaled_int(F.col("score"), rules.rank_digits)).alias("misfit"),
        "pkg",
        "aid",
    )
    # A user has at most one candidate per offer, so this window needs no skew handling.
    ranked = number_rows(
        candidates.select("aid", "pkg", "score"), ["aid"], [sort_key], "choice", False
    )
    ranked = materialize(
        ranked.withColumn("choice", F.col("choice").cast("int")), "candidates"
    )
    num_users, num_offers = ranked.agg(
        F.count_if(F.col("choice") == 1), F.count_distinct("pkg")
    ).first()
    quota = math.ceil(num_users / max(num_offers, 1))

    def find_cutoffs(proposals: DataFrame, is_skewed: bool) -> DataFrame:
        ranked_proposals = number_rows(
            proposals, ["pkg"], [sort_key], "place", sliced=is_skewed
        )
        return ranked_proposals.filter(F.col("place") == quota + 1).select(
            "pkg", sort_key.alias("closed_from")
        )

    proposals, all_cutoffs = ranked.filter("choice = 1"), None
    while True:
        new_cutoffs, num_over_quota = materialize_with_count(
            per_key(proposals, ["pkg"], find_cutoffs), "full"
        )
        if not num_over_quota:
            return (
                ranked.filter("choice = 1").select("aid").join(proposals, "aid", "left")
            )
        all_cutoffs = (
            new_cutoffs if all_cutoffs is None else all_cutoffs.union(new_cutoffs)
        )
        current_cutoffs = all_cutoffs.groupBy("pkg").agg(
            F.min("closed_from").alias("closed_from")
        )
        proposals = materialize(
            ranked.join(broadcast_offers(current_cutoffs), "pkg", "left")
            .filter(F.col("closed_from").isNull() | (sort_key < F.col("closed_from")))
            .groupBy("aid")
            .agg(F.min_by(F.struct("pkg", "score", "choice"), "choice").alias("best"))
            .select("aid", "best.*"),
            "applications",
        )


@leaves_only_result
def offer_user_allocation(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Assign each user at most one offer by descending score, with an equal quota per offer."""
    inputs = Inputs(spark, data_dir, dated=False)
    return allocate_users(
        find_prospects(inputs.installs, load_seed_lists(inputs, ranking))
    )
