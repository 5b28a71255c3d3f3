"""User-level funnels and last-click attribution across impressions, clicks and installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import safe_divide
from coplay.operators.audience import distinct_offers
from coplay.operators.rates import AdLogs
from coplay.operators.skew import per_key
from coplay.operators.timeline import (
    USER_AND_APP,
    is_kind,
    get_timestamped_events,
    with_last_click,
)
from coplay.sources.inputs import Inputs


def build_user_funnel(ads: AdLogs, offers: DataFrame) -> DataFrame:
    """Count each offer's users at the impression, click and install stages of the funnel.

    A click counts only if it follows an impression, and an install only if its last click counts.
    """
    has_prior_impression = F.col("show_ts").isNotNull()
    stages = {
        "shown": is_kind("show"),
        "clicked": is_kind("click") & has_prior_impression,
        "installed": is_kind("install") & has_prior_impression,
    }

    def flag_funnel_stages(events: DataFrame, is_skewed: bool) -> DataFrame:
        stage_flags = (
            F.bool_or(condition).alias(stage) for stage, condition in stages.items()
        )
        return (
            with_last_click(events, is_skewed).groupBy(*USER_AND_APP).agg(*stage_flags)
        )

    user_stages = per_key(
        get_timestamped_events(ads, offers), USER_AND_APP, flag_funnel_stages
    )
    counts = user_stages.groupBy("pkg").agg(
        *(F.count_if(stage).alias(stage) for stage in stages)
    )
    rates = {
        "user_ctr": safe_divide("clicked", "shown"),
        "user_cvr": safe_divide("installed", "clicked"),
    }
    return (
        distinct_offers(offers).join(counts, "pkg", "left").fillna(0).withColumns(rates)
    )


def attribute_installs(ads: AdLogs) -> DataFrame:
    """Return distinct installs with the last click, its last impression and a prior click count."""
    events = per_key(get_timestamped_events(ads), USER_AND_APP, with_last_click)
    return events.filter(is_kind("install")).select(
        *USER_AND_APP,
        F.col("ts").alias("install_ts"),
        "click_ts",
        "show_ts",
        "prior_clicks",
    )


def offer_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each offer's unique-user funnel, ignoring duplicate events and orphan clicks."""
    inputs = Inputs(spark, data_dir)
    return build_user_funnel(inputs.ads(), inputs.offers)


def install_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute ad installs to the last click and its impression, keeping unattributed installs."""
    return attribute_installs(Inputs(spark, data_dir).ads())
