"""Ad event counts and the click-through and conversion rates derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.measures import safe_divide
from coplay.operators.lookups import filter_by_keys

# Ad logs keyed by event type: "show", "click" or "install".
AdLogs = Mapping[str, DataFrame]

# Count column name for each event type.
COUNTS = {"show": "shows", "click": "clicks", "install": "installs"}
COUNTS_SCHEMA = "shows bigint, clicks bigint, installs bigint"

# The (denominator, numerator) event types of each rate.
RATES = {"ctr": ("show", "click"), "cvr": ("click", "install")}


def union_ad_events(ad_logs: AdLogs, offers: DataFrame | None = None) -> DataFrame:
    """Union the ad logs, keeping only events for advertised apps if ``offers`` is given.

    Each row gets its event type in ``kind`` and the 0/1 indicators ``shows``, ``clicks`` and
    ``installs``, so a single aggregation with :func:`sum_event_counts` replaces a join per log.
    """
    tagged_logs = (log.withColumn("kind", F.lit(kind)) for kind, log in ad_logs.items())
    events = reduce(DataFrame.unionByName, tagged_logs).withColumns(
        {
            col_name: (F.col("kind") == kind).cast("bigint")
            for kind, col_name in COUNTS.items()
        }
    )
    return (
        events
        if offers is None
        else filter_by_keys(events, "pkg", offers.select("pkg"))
    )


def sum_event_counts(condition: Column | None = None) -> list[Column]:
    """Return sums of the three counts, optionally filtered by ``condition``; 0 if no rows match."""
    count_exprs = {
        col_name: (
            F.col(col_name) if condition is None else F.when(condition, F.col(col_name))
        )
        for col_name in COUNTS.values()
    }
    return [
        F.zeroifnull(F.sum(expr)).alias(col_name)
        for col_name, expr in count_exprs.items()
    ]


def count_events_by_user(ad_logs: AdLogs, offers: DataFrame) -> DataFrame:
    """Count shows, clicks and installs per ``aid`` and advertised ``pkg``.

    Join this to an audience instead of the raw events: pre-aggregating reduces a shared id to
    one row per offer, no matter how many events it has.
    """
    return (
        union_ad_events(ad_logs, offers).groupBy("aid", "pkg").agg(*sum_event_counts())
    )


def rate(metric: str, counts: Column | None = None) -> Column:
    """Compute "ctr" or "cvr" from count columns or a struct of them; null on a zero denominator."""
    denominator, numerator = (
        F.col(COUNTS[kind]) if counts is None else counts[COUNTS[kind]]
        for kind in RATES[metric]
    )
    return safe_divide(numerator, denominator)


def observed_rate(metric: str, counts: Column | None = None) -> Column:
    """Like :func:`rate`, but return null unless both event counts are nonzero."""
    return F.nullif(rate(metric, counts), F.lit(0.0))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``ctr`` and ``cvr`` to a DataFrame with ``shows``, ``clicks`` and ``installs``."""
    return counts.withColumns({metric: rate(metric) for metric in RATES})


def build_rate_report(
    metric: str, ad_logs: AdLogs, offers: DataFrame, audience: DataFrame | None = None
) -> DataFrame:
    """Compute "ctr" or "cvr" for each offer listing, optionally restricted to an audience.

    Counts are of events, not users, and events are not matched to each other, so a rate may exceed
    1. Offers missing either event type are dropped, and duplicate listings produce duplicate rows.
    """
    if audience is None:
        event_counts = union_ad_events(ad_logs)
    else:
        event_counts = count_events_by_user(ad_logs, offers).join(
            audience, "aid", "left_semi"
        )
    rates = (
        event_counts.groupBy("pkg")
        .agg(*sum_event_counts())
        .select("pkg", observed_rate(metric).alias(metric))
    )
    return rates.dropna().join(offers.select("pkg"), "pkg")
