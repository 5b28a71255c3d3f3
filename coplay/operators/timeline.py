"""As-of lookups over ad events per user and app. With no linking id, events are matched by time.

Events are sorted into one timeline and scanned with running aggregates, which avoids joining each
event to all earlier ones. These functions are meant for :func:`~coplay.operators.skew.per_key`:
when ``hot`` is set, a timeline is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.nulls import all_not_null
from coplay.operators.ordering import with_running_aggregates, deduplicate_rows
from coplay.operators.rates import AdLogs, union_ad_events

USER_AND_APP = ["aid", "pkg"]

# Order by plain columns so that Spark can reuse the sort for a second pass over a timeline.
_EVENT_ORDER = ["ts", "step"]


def is_kind(kind: str) -> Column:
    """Return a predicate matching events of the given type: "show", "click" or "install"."""
    return F.col("kind") == kind


def get_timestamped_events(
    ad_logs: AdLogs, offers: DataFrame | None = None
) -> DataFrame:
    """Select ``kind``, ``aid``, ``pkg`` and ``ts`` where all are non-null, keeping duplicates."""
    valid_events = union_ad_events(ad_logs, offers).filter(
        all_not_null(*USER_AND_APP, "ts")
    )
    return valid_events.select("kind", *USER_AND_APP, "ts")


def with_last_show(events: DataFrame, hot: bool) -> DataFrame:
    """Deduplicate events and add the ``last_show`` time and ``prior_shows`` count as of each one.

    ``first_click`` flags the earliest click among those with the same last show. Timestamp
    ties are broken by funnel ``step``.
    """
    is_show = is_kind("show")
    is_click = is_kind("click")
    funnel_step = F.when(is_show, 0).when(is_click, 1).otherwise(2)
    deduplicated = deduplicate_rows(
        events.withColumn("step", funnel_step), USER_AND_APP, _EVENT_ORDER, hot
    )
    sums = {"prior_shows": is_show.cast("int")}
    maxima = {
        "last_show": F.when(is_show, F.col("ts")),
        "_clicked": F.when(is_click, F.col("ts")),
    }
    with_preceding = with_running_aggregates(
        deduplicated,
        USER_AND_APP,
        _EVENT_ORDER,
        sums,
        maxima,
        hot,
        include_current=False,
    )
    last_show = F.col("last_show")
    is_show_unclicked = F.coalesce(F.col("_clicked") < last_show, last_show.isNotNull())
    inclusive_aggregates = {
        "prior_shows": F.col("prior_shows") + sums["prior_shows"],
        "last_show": F.coalesce(maxima["last_show"], last_show),
    }
    flagged = with_preceding.withColumn(
        "first_click", is_click & is_show_unclicked
    ).drop("_clicked")
    return flagged.withColumns(inclusive_aggregates)


def with_last_click(events: DataFrame, hot: bool) -> DataFrame:
    """Add last-click attribution to distinct clicks, installs and each timeline's first show.

    Adds ``click_ts``, the last click as of the event; ``show_ts``, the last show as of that click;
    and ``prior_clicks``, the running click count including the current event.
    """
    is_click = is_kind("click")
    sums = {"prior_clicks": is_click.cast("int")}
    maxima = {
        "click_ts": F.when(is_click, F.col("ts")),
        "show_ts": F.when(is_click, F.col("last_show")),
    }
    # Once each click carries its last show, all shows but the first can be dropped.
    filtered_events = with_last_show(events, hot).filter(
        ~is_kind("show") | (F.col("prior_shows") == 1)
    )
    return with_running_aggregates(
        filtered_events, USER_AND_APP, _EVENT_ORDER, sums, maxima, sliced=hot
    )
