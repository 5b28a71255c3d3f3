"""Features of a user and an advertised app that are known before the user responds to the ad.

An example is a row of ``aid``, ``pkg``, the load date ``dt`` and the outcome ``label``. To prevent
target leakage, history features exclude the example's date and preference features exclude its app.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.functions.measures import safe_divide
from coplay.functions.nulls import all_not_null
from coplay.operators.categories import get_primary_categories
from coplay.operators.cousage import CoUsage
from coplay.operators.lookups import broadcast_if_small, broadcast_offers
from coplay.operators.skew import per_key, restore_partitioning
from coplay.rules import WAVES, WIDEST_WAVE, Rules
from coplay.sources.workspace import materialize

# Smoothing strength for each history level, as a pseudo-count of examples at the base rate.
HISTORY_PRIORS = {"app": 50, "user": 10, "pair": 3}


def with_history_counts(examples: DataFrame, is_training: Column) -> DataFrame:
    """Add counts of training examples and positives on other days, per app, user and user-app pair.

    Counts for apps and for hot keys (shared user ids) are pre-aggregated by day and joined back. A
    user-app pair has at most one example per day.
    """
    counters = {
        "cases": is_training.cast("int"),
        "hits": (is_training & F.col("label")).cast("int"),
    }

    def sum_over_other_days(level: str, *keys: str) -> dict[str, Column]:
        key_window = Window.partitionBy(*keys)
        day_window = Window.partitionBy(*keys, "dt")
        return {
            f"{level}_{name}": F.sum(name).over(key_window)
            - F.sum(name).over(day_window)
            for name in counters
        }

    def materialize_history(df: DataFrame, level: str, key: str) -> DataFrame:
        daily_counts = df.groupBy(key, "dt").agg(
            *(F.sum(name).alias(name) for name in counters)
        )
        history = daily_counts.withColumns(sum_over_other_days(level, key)).drop(
            *counters
        )
        return materialize(history, f"{level}-records")

    def with_user_and_pair_history(df: DataFrame, hot: bool) -> DataFrame:
        pair_history = df.withColumns(sum_over_other_days("pair", "aid", "pkg"))
        if hot:
            user_history = broadcast_if_small(materialize_history(df, "user", "aid"))
            return pair_history.join(user_history, ["aid", "dt"])
        return pair_history.withColumns(sum_over_other_days("user", "aid"))

    flagged = examples.withColumns(counters)
    app_history = broadcast_offers(materialize_history(flagged, "app", "pkg"))
    return (
        per_key(flagged, ["aid"], with_user_and_pair_history)
        .join(app_history, ["pkg", "dt"])
        .drop(*counters)
    )


def history_features(base_rate: float, history_days: Column) -> dict[str, Column]:
    """Return features from :func:`with_history_counts` output covering ``history_days`` days."""
    lifts = {
        f"{level}_lift": F.log(
            (F.col(f"{level}_hits") / base_rate + prior)
            / (F.col(f"{level}_cases") + prior)
        )
        for level, prior in HISTORY_PRIORS.items()
    }
    return lifts | {"daily_cases": F.log1p(safe_divide("user_cases", history_days))}


def build_preference_profiles(
    runs: DataFrame, installs: DataFrame, advertised_apps: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Build profiles of the users and the distinct ``advertised_apps`` to join to the examples.

    Returns:
        User profiles, per ``aid``: the app count ``apps``, the counts ``by_category``, and
        ``held_since``, the first load date of each app that is advertised or related to an
        advertised app. App profiles, per ``pkg``: the category ``gp`` and the ``related`` games,
        most similar first. Both tables represent games as hashes.
    """
    neighbors, categories = run_concurrently(
        runs.sparkSession,
        lambda: materialize(
            CoUsage.of(runs, rules).related(WIDEST_WAVE, advertised_apps), "lists"
        ),
        lambda: materialize(
            get_primary_categories(runs).toDF("pkg", "gp"), "categories"
        ),
    )
    relevant_apps = advertised_apps.union(neighbors.select("pkg2name")).distinct()
    app_metadata = categories.join(
        relevant_apps.withColumn("hash", F.xxhash64("pkg")), "pkg", "full"
    )
    events = installs.select("aid", "pkg", "dt").union(
        runs.select("aid", "pkgname", "dt")
    )
    user_profiles = _build_user_profiles(
        events.filter(all_not_null("aid", "pkg")), materialize(app_metadata, "facts")
    )

    ranked_neighbor = F.struct("rn", F.xxhash64("pkg2name").alias("hash"))
    related = neighbors.groupBy(F.col("pkg1name").alias("pkg")).agg(
        F.sort_array(F.collect_list(ranked_neighbor))["hash"].alias("related")
    )
    app_profiles = advertised_apps.join(related, "pkg", "left").join(
        categories, "pkg", "left"
    )
    return user_profiles, materialize(app_profiles, "apps")


def _build_user_profiles(events: DataFrame, app_metadata: DataFrame) -> DataFrame:
    """Aggregate events into one row per user.

    Row size is bounded by the categories and the neighbor lists, even for a shared user id.
    """
    app_entry = F.when(F.col("hash").isNotNull(), F.struct("hash", "since"))
    category_entry = F.when(F.col("gp").isNotNull(), F.struct("gp", "apps"))

    def aggregate_profiles(df: DataFrame, hot: bool) -> DataFrame:
        user_apps = df.groupBy("aid", "pkg").agg(F.min("dt").alias("since"))
        return (
            restore_partitioning(
                user_apps.join(app_metadata, "pkg", "left"), ["aid"], hot
            )
            .groupBy("aid", "gp")
            .agg(
                F.count("*").alias("apps"), F.collect_list(app_entry).alias("holdings")
            )
            .groupBy("aid")
            .agg(
                F.sum("apps").alias("apps"),
                F.map_from_entries(F.collect_list(category_entry)).alias("by_category"),
                F.map_from_entries(F.flatten(F.collect_list("holdings"))).alias(
                    "held_since"
                ),
            )
        )

    return per_key(events, ["aid"], aggregate_profiles)


def with_preference_counts(
    examples: DataFrame, user_profiles: DataFrame, app_profiles: DataFrame
) -> DataFrame:
    """Join examples to the profiles from :func:`build_preference_profiles` and count the overlap.

    Adds ``own_since``, the date the user was first seen with the example's app, and counts of the
    user's other apps: in total (``other_apps``), in the app's category (``same_category``), among
    its nearest neighbors (``near``) and among all its neighbors (``listed``).
    """
    has_app = F.col("own_since").isNotNull().cast("int")
    user_app_hashes = F.map_keys("held_since")
    counts = {
        "other_apps": F.col("apps") - has_app,
        "same_category": F.col("by_category")[F.col("gp")] - has_app,
        "near": F.array_size(
            F.array_intersect(F.slice("related", 1, WAVES[0]), user_app_hashes)
        ),
        "listed": F.array_size(F.array_intersect("related", user_app_hashes)),
    }
    return (
        examples.join(user_profiles, "aid", "left")
        .join(broadcast_offers(app_profiles), "pkg")
        .withColumn("own_since", F.col("held_since")[F.xxhash64("pkg")])
        .withColumns(counts)
    )


def preference_features() -> dict[str, Column]:
    """Return features from :func:`with_preference_counts` output."""
    features = {
        "had_app": (F.col("own_since") < F.col("dt")).cast("int"),
        "library_size": F.log1p("other_apps"),
    }
    for count_col in ("same_category", "near", "listed"):
        features[f"{count_col}_size"] = F.log1p(count_col)
        features[f"{count_col}_share"] = F.sqrt(safe_divide(count_col, "other_apps"))
    return features
