"""Targeting effectiveness: rates by wave, by offer-specific audience and by seed game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import safe_divide
from coplay.operators.audience import (
    to_neighbor_lists,
    audience,
    distinct_offers,
    join_installs_to_lists,
    offer_lists,
    build_offer_audiences,
)
from coplay.operators.days import get_load_dates, split_by_age
from coplay.operators.rates import (
    RATES,
    AdLogs,
    rate,
    sum_event_counts,
    count_events_by_user,
    with_rates,
)
from coplay.rules import DEFAULT_RULES, WAVES, Rules
from coplay.plans.lists import load_seed_lists, load_neighbors
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import literal_rows
from coplay.sources.workspace import materialize

# Sentinel ``ring`` value for users who are not in any wave.
OUTSIDE_AUDIENCE = 0


def _counts_by_ring(ads: AdLogs, offers: DataFrame, members: DataFrame) -> DataFrame:
    """Count events per user and offer, adding the user's narrowest wave as ``ring``."""
    user_rings = materialize(
        members.select("aid", F.col("wave").alias("ring")), "members"
    )
    return (
        count_events_by_user(ads, offers)
        .join(user_rings, "aid", "left")
        .fillna({"ring": OUTSIDE_AUDIENCE})
    )


def compute_lift_by_wave(
    ads: AdLogs, offers: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute event counts, rates and lift relative to all traffic for each offer and wave."""
    ring_counts = (
        _counts_by_ring(ads, offers, members)
        .groupBy("pkg", "ring")
        .agg(*sum_event_counts())
    )
    in_wave = (F.col("ring") != OUTSIDE_AUDIENCE) & (F.col("ring") <= F.col("wave"))
    wave_counts = (
        distinct_offers(offers)
        .join(ring_counts, "pkg", "left")
        .withColumn("wave", F.explode(F.lit(list(WAVES))))
        .groupBy("pkg", "wave")
        .agg(*sum_event_counts(in_wave), F.struct(*sum_event_counts()).alias("all"))
    )
    lift_cols = {
        f"{name}_lift": safe_divide(name, rate(name, F.col("all"))) for name in RATES
    }
    return with_rates(wave_counts).withColumns(lift_cols).drop("all")


def compute_rates_by_ring(
    ads: AdLogs, offers: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute counts and rates across offers for the users each wave adds and for non-members."""
    user_counts = (
        _counts_by_ring(ads, offers, members)
        .groupBy("ring", "aid")
        .agg(*sum_event_counts())
    )
    all_rings = literal_rows(
        offers.sparkSession,
        [(ring,) for ring in (OUTSIDE_AUDIENCE, *WAVES)],
        "ring int",
    )
    shown_users = F.count(F.when(F.col("shows") > 0, F.col("aid"))).alias("shown_users")
    padded = user_counts.unionByName(all_rings, allowMissingColumns=True)
    return with_rates(padded.groupBy("ring").agg(shown_users, *sum_event_counts()))


def compare_click_shares(
    ads: AdLogs, offers: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Run a two-proportion z-test on user click rates inside and outside each offer's audience.

    Args:
        audiences: Distinct (``pkg``, ``aid``) pairs defining each offer's audience.
    """
    in_audience = F.col("inside").isNotNull()
    has_clicked = F.col("clicks") > 0
    group_counts = (
        count_events_by_user(ads, offers)
        .filter(F.col("aid").isNotNull() & (F.col("shows") > 0))
        .join(audiences.withColumn("inside", F.lit(True)), ["aid", "pkg"], "left")
        .groupBy("pkg")
        .agg(
            F.count_if(in_audience).alias("shown_in"),
            F.count_if(in_audience & has_clicked).alias("clicked_in"),
            F.count_if(~in_audience).alias("shown_out"),
            F.count_if(~in_audience & has_clicked).alias("clicked_out"),
        )
    )
    pooled_rate = (F.col("clicked_in") + F.col("clicked_out")) / (
        F.col("shown_in") + F.col("shown_out")
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (safe_divide(F.lit(1), "shown_in") + safe_divide(F.lit(1), "shown_out"))
    )
    rate_diff = safe_divide("clicked_in", "shown_in") - safe_divide(
        "clicked_out", "shown_out"
    )
    return group_counts.withColumn("z", safe_divide(rate_diff, F.sqrt(variance)))


def build_pre_campaign_audiences(
    runs: DataFrame,
    installs: DataFrame,
    offers: DataFrame,
    impressions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build each offer's narrowest-wave audience from pre-campaign data.

    Only rows loaded before the first impression are used, to avoid leakage from the ads.
    """
    campaign_start = min(get_load_dates(impressions), default=None)
    prior_runs, _ = split_by_age(runs, campaign_start, 1)
    prior_installs, _ = split_by_age(installs, campaign_start, 1)
    return build_offer_audiences(
        prior_installs, offer_lists(prior_runs, offers, WAVES[0], rules)
    )


def compute_rates_by_seed(
    ads: AdLogs, installs: DataFrame, seed_lists: DataFrame
) -> DataFrame:
    """Compute each offer's event counts and rates among the ``installers`` of each seed game."""
    user_counts = join_installs_to_lists(installs, seed_lists).join(
        count_events_by_user(ads, seed_lists), ["aid", "pkg"], "left"
    )
    padded = user_counts.unionByName(seed_lists, allowMissingColumns=True)
    installer_count = F.count("aid").alias("installers")
    return with_rates(
        padded.groupBy("pkg", "neighbor").agg(installer_count, *sum_event_counts())
    )


def wave_rate_lift(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Compare each offer's rates in each of the four waves with its all-traffic baseline."""
    inputs = Inputs(spark, data_dir, dated=False)
    members = audience(inputs.installs, load_seed_lists(inputs, ranking))
    return compute_lift_by_wave(inputs.ads(), inputs.offers, members)


def wave_ring_rates(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Compute marginal rates for the users added by each audience expansion."""
    inputs = Inputs(spark, data_dir, dated=False)
    members = audience(inputs.installs, load_seed_lists(inputs, ranking))
    return compute_rates_by_ring(inputs.ads(), inputs.offers, members)


def own_audience_click_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each offer's pre-campaign audience has a higher click rate than other users."""
    inputs = Inputs(spark, data_dir)
    ads = inputs.ads("show", "click")
    audiences = build_pre_campaign_audiences(
        inputs.runs, inputs.installs, inputs.offers, ads["show"]
    )
    return compare_click_shares(ads, inputs.offers, audiences)


def neighbor_seed_rates(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Break down each offer's click and install rates by its 20 nearest seed games."""
    inputs = Inputs(spark, data_dir, dated=False)
    seed_lists = to_neighbor_lists(
        load_neighbors(inputs, ranking).related(games=inputs.offers)
    )
    return compute_rates_by_seed(
        inputs.ads(), inputs.installs, materialize(seed_lists, "offer-lists")
    )
