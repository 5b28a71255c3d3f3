"""Incremental installs from each offer's ads, measured against a holdout group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import safe_divide
from coplay.functions.nulls import all_not_null
from coplay.operators.audience import distinct_offers
from coplay.operators.lookups import filter_by_keys
from coplay.sources.inputs import Inputs

ARMS = ("treated", "holdout")


def _build_user_outcomes(
    enrollments: DataFrame,
    impressions: DataFrame,
    install_logs: Sequence[DataFrame],
    offers: DataFrame,
) -> DataFrame:
    """Return the ``arm`` and post-enrollment ``shown`` and ``installed`` flags per user and offer.

    Users enrolled in both arms get the arm "both". Only the latest impression and install matter,
    so the logs are unioned and aggregated once instead of joined.
    """
    valid_enrollments = enrollments.filter(F.col("arm").isin(*ARMS))
    events = [
        valid_enrollments.select("aid", "pkg", "ts", "arm"),
        impressions.select("aid", "pkg", "ts", F.col("ts").alias("shown")),
        *(
            log.select("aid", "pkg", "ts", F.col("ts").alias("installed"))
            for log in install_logs
        ),
    ]
    events = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), events)
    enrolled_at = F.min(F.when(all_not_null("arm"), F.col("ts")))
    is_treated, is_holdout = (F.bool_or(F.col("arm") == arm) for arm in ARMS)
    arm = (
        F.when(is_treated & is_holdout, "both")
        .when(is_treated, "treated")
        .when(is_holdout, "holdout")
    )
    return (
        filter_by_keys(events.filter(all_not_null("aid", "ts")), "pkg", offers)
        .groupBy("aid", "pkg")
        .agg(
            arm.alias("arm"),
            *(
                (F.max(event) >= enrolled_at).alias(event)
                for event in ("shown", "installed")
            ),
        )
    )


def compute_incremental_lift(
    enrollments: DataFrame,
    impressions: DataFrame,
    install_logs: Sequence[DataFrame],
    offers: DataFrame,
) -> DataFrame:
    """Compare post-enrollment install rates between each offer's treated and holdout arms.

    This is an intent-to-treat analysis: users count in their assigned arm whether or not they saw
    an ad. Installs may come from any of ``install_logs``. Users assigned to both arms count only
    as ``conflicts``.

    Returns:
        One row per offer ``pkg`` with each arm's total, ``_shown`` and ``_installers`` user counts.
        If neither arm is empty, it also has the absolute ``lift`` in install rate, the lift's
        ``std_error`` and ``incremental_installs``.
    """

    def count_by_arm(suffix: str, condition: Column) -> list[Column]:
        return [
            F.count_if((F.col("arm") == arm) & condition).alias(arm + suffix)
            for arm in ARMS
        ]

    arm_counts = (
        _build_user_outcomes(enrollments, impressions, install_logs, offers)
        .groupBy("pkg")
        .agg(
            *count_by_arm("", F.lit(True)),
            F.count_if(F.col("arm") == "both").alias("conflicts"),
            *count_by_arm("_shown", F.col("shown")),
            *count_by_arm("_installers", F.col("installed")),
        )
    )
    install_rates = {arm: safe_divide(f"{arm}_installers", arm) for arm in ARMS}
    lift = install_rates["treated"] - install_rates["holdout"]
    std_error = F.sqrt(
        sum(safe_divide(rate * (1 - rate), arm) for arm, rate in install_rates.items())
    )
    effects = {
        "lift": lift,
        "incremental_installs": lift * F.col("treated"),
        "std_error": std_error,
    }
    return (
        distinct_offers(offers)
        .join(arm_counts, "pkg", "left")
        .fillna(0)
        .withColumns(effects)
    )


def offer_incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental installs from each offer's ads relative to its holdout arm."""
    inputs = Inputs(spark, data_dir)
    install_logs = [inputs.read("ad_installs"), inputs.installs]
    enrollments = inputs.read("ad_test_groups")
    impressions = inputs.read("ad_shows")
    return compute_incremental_lift(
        enrollments, impressions, install_logs, inputs.offers
    )
