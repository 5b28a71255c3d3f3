"""Ad quality metrics beyond CTR and CVR: ad fatigue, click fraud, and install activation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import safe_divide
from coplay.functions.nulls import all_not_null
from coplay.operators.lookups import filter_by_keys
from coplay.operators.rates import AdLogs
from coplay.operators.skew import per_key
from coplay.operators.timeline import (
    USER_AND_APP,
    is_kind,
    get_timestamped_events,
    with_last_show,
)
from coplay.plans.targeting.attribution import attribute_installs
from coplay.sources.inputs import Inputs

# Click-to-install time thresholds. An install within seconds is too fast for a real download and
# indicates click injection; an install a day later was probably not driven by the click.
DELAYS = {
    "within_10s": timedelta(seconds=10),
    "within_hour": timedelta(hours=1),
    "within_day": timedelta(days=1),
}


def compute_frequency_response(
    ads: AdLogs, offers: DataFrame, max_frequency: int = 10
) -> DataFrame:
    """Compute each offer's click share by exposure number (a user's first, second, ... show).

    Each click is attributed to the latest preceding show, and resent events are deduplicated.
    Shows numbered ``max_frequency`` or higher are grouped into one row.

    Returns:
        ``pkg``, ``nth_show``, ``shows``, ``clicked_shows`` and their ``click_share``.
    """
    is_show = is_kind("show")
    first_click = F.col("first_click")
    return (
        per_key(get_timestamped_events(ads, offers), USER_AND_APP, with_last_show)
        .filter(is_show | first_click)
        .groupBy(
            "pkg",
            F.least("prior_shows", F.lit(max_frequency)).cast("int").alias("nth_show"),
        )
        .agg(
            F.count_if(is_show).alias("shows"),
            F.count_if(first_click).alias("clicked_shows"),
        )
        .withColumn("click_share", safe_divide("clicked_shows", "shows"))
    )


def count_delays(attributed_installs: DataFrame) -> DataFrame:
    """Count each app's ``installs``, those ``with_click``, and those within each of ``DELAYS``."""
    delay = F.col("install_ts") - F.col("click_ts")
    return attributed_installs.groupBy("pkg").agg(
        F.count("*").alias("installs"),
        F.count("click_ts").alias("with_click"),
        *(
            F.count_if(delay <= F.lit(limit)).alias(name)
            for name, limit in DELAYS.items()
        ),
    )


def count_activations(
    ad_installs: DataFrame, runs: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compute activation metrics per offer for ad installers with a non-null ``aid``.

    Returns:
        ``pkg``, ``installers``, ``reinstallers`` (first ran the app before the load date of their
        first ad install), ``activated`` (first ran it on or after that date), and
        ``activation_rate`` (activated users divided by installers who were new to the app).
    """
    installed = F.col("installed")
    first_run = F.col("first_run")
    new_users = F.col("installers") - F.col("reinstallers")
    events = ad_installs.select(
        "aid", "pkg", F.col("dt").alias("installed")
    ).unionByName(
        runs.select(
            "aid", F.col("pkgname").alias("pkg"), F.col("dt").alias("first_run")
        ),
        allowMissingColumns=True,
    )
    return (
        filter_by_keys(events.filter(all_not_null("aid")), "pkg", offers)
        .groupBy(*USER_AND_APP)
        .agg(F.min(installed).alias("installed"), F.min(first_run).alias("first_run"))
        .filter(installed.isNotNull())
        .groupBy("pkg")
        .agg(
            F.count("*").alias("installers"),
            F.count_if(first_run < installed).alias("reinstallers"),
            F.count_if(first_run >= installed).alias("activated"),
        )
        .withColumn("activation_rate", safe_divide("activated", new_users))
    )


def offer_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each offer's click share changes with repeat exposure, to set a frequency cap."""
    inputs = Inputs(spark, data_dir)
    return compute_frequency_response(inputs.ads("show", "click"), inputs.offers)


def click_install_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click-to-install times per app, to detect click injection and click flooding."""
    return count_delays(
        attribute_installs(Inputs(spark, data_dir).ads("click", "install"))
    )


def ad_install_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each offer's ad installs bring a new user who then runs the app."""
    inputs = Inputs(spark, data_dir)
    return count_activations(inputs.read("ad_installs"), inputs.runs, inputs.offers)
