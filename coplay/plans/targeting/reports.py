"""Click and conversion rates per offer, over all traffic and within the audience."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.operators.audience import audience, distinct_offers
from coplay.operators.rates import (
    COUNTS,
    RATES,
    AdLogs,
    union_ad_events,
    build_rate_report,
    sum_event_counts,
)
from coplay.plans.lists import load_seed_lists
from coplay.plans.targeting.waves import SCRATCH_PREFIX, write_wave
from coplay.rules import WIDEST_WAVE
from coplay.sources.catalog import register_inputs, read_catalog_table
from coplay.sources.inputs import AD_TABLES, Inputs
from coplay.sources.workspace import create_scratch_folder


def build_report_from_tables(
    spark: SparkSession,
    rate: str,
    table_names: Mapping[str, str],
    audience_table: str | None = None,
) -> DataFrame:
    """Build the "ctr" or "cvr" report from catalog tables.

    Args:
        table_names: Catalog names of input tables that are not registered under their default
            name, such as ``{"ad_shows": "ads.impressions"}``.
        audience_table: A table with an ``aid`` column. If set, only its users' events are counted.
    """

    def read_input(table: str) -> DataFrame:
        return read_catalog_table(spark, table_names.get(table, table), table)

    ads = {kind: read_input(AD_TABLES[kind]) for kind in RATES[rate]}
    members = spark.table(audience_table) if audience_table else None
    return build_rate_report(rate, ads, read_input("offers"), members)


def count_app_events(ads: AdLogs, offers: DataFrame) -> DataFrame:
    """Count events and distinct users by event kind for every logged app, advertised or not."""
    user_counts = [
        F.count(F.when(F.col(count_col) > 0, F.col("aid"))).alias(f"{kind}_users")
        for kind, count_col in COUNTS.items()
    ]
    per_user = union_ad_events(ads).groupBy("pkg", "aid").agg(*sum_event_counts())
    advertised_apps = distinct_offers(offers).withColumn("is_offer", F.lit(True))
    per_app = per_user.groupBy("pkg").agg(*sum_event_counts(), *user_counts)
    return per_app.join(advertised_apps, "pkg", "left").fillna({"is_offer": False})


def _all_traffic_report(spark: SparkSession, data_dir: str, rate: str) -> DataFrame:
    tables = ["offers", *(AD_TABLES[kind] for kind in RATES[rate])]
    view_names = register_inputs(
        Inputs(spark, data_dir, dated=False), tables, SCRATCH_PREFIX
    )
    return build_report_from_tables(spark, rate, view_names)


def _audience_report(
    spark: SparkSession, data_dir: str, rate: str, ranking: str | None
) -> DataFrame:
    inputs = Inputs(spark, data_dir, dated=False)
    members = audience(inputs.installs, load_seed_lists(inputs, ranking))
    wave_df = write_wave(
        members, WIDEST_WAVE, create_scratch_folder(spark, "waves"), SCRATCH_PREFIX
    )
    return build_rate_report(rate, inputs.ads(*RATES[rate]), inputs.offers, wave_df)


def offer_ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offer's CTR (clicks per show) over all traffic, as a targeting baseline."""
    return _all_traffic_report(spark, data_dir, "ctr")


def offer_cvr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offer's CVR (installs per click) over all traffic, as a targeting baseline."""
    return _all_traffic_report(spark, data_dir, "cvr")


def audience_ctr_report(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Report each offer's CTR (clicks per show) for users in the widest wave."""
    return _audience_report(spark, data_dir, "ctr", ranking)


def audience_cvr_report(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """Report each offer's CVR (installs per click) for users in the widest wave."""
    return _audience_report(spark, data_dir, "cvr", ranking)


def app_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad events and users per app, including apps excluded from the rate reports."""
    inputs = Inputs(spark, data_dir, dated=False)
    return count_app_events(inputs.ads(), inputs.offers)
