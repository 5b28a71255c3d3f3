"""Segment active players by the game categories they play.

Segments are fitted with k-means, initialized by grouping players by their top category. Each
iteration refines that grouping, and the result is deterministic. Spark ML supports only random
initialization, which tends to produce less compact clusters than that grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import argmax_by
from coplay.functions.nulls import all_not_null
from coplay.operators.activity import filter_game_runs, is_active
from coplay.operators.groups import collect_bounded_groups
from coplay.operators.lookups import broadcast_if_small
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import literal_rows, replace_table
from coplay.sources.workspace import (
    leaves_only_result,
    materialize,
    create_scratch_folder,
)

# Fixed-point resolution for distances, so identical profiles get identical sums in any row order.
_RESOLUTION = 2.0**-40


def build_category_profiles(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a ``profile`` per active ``aid`` that maps each category to its share of game runs."""
    game_runs = filter_game_runs(runs, rules).filter(all_not_null("aid"))
    users = collect_bounded_groups(game_runs, "aid", F.col("gp"), rules.max_runs, "gps")
    run_count = F.size("gps")
    categories = F.array_distinct("gps")
    shares = F.transform(
        categories,
        lambda gp: (run_count - F.size(F.array_remove("gps", gp))) / run_count,
    )
    profile = F.map_from_arrays(categories, shares).alias("profile")
    return users.filter(is_active(run_count, rules)).select("aid", profile)


def _collect_most_frequent(df: DataFrame, value: Column, limit: int) -> list:
    counts = df.select(value.alias("value")).groupBy("value").count()
    return [row.value for row in counts.orderBy(F.desc("count"), "value").take(limit)]


def _top_category() -> Column:
    """Return the category with the largest share in a profile, breaking ties lexicographically."""
    max_share = F.array_max(F.map_values("profile"))
    return F.array_min(
        F.map_keys(F.map_filter("profile", lambda _, share: share == max_share))
    )


def _compute_centroids(players: DataFrame) -> DataFrame:
    """Compute each ``segment``'s size ``users`` and its centroid, as ``mean_share`` per ``gp``."""
    segment_sizes = players.groupBy("segment").agg(F.count("*").alias("users"))
    return (
        players.select("segment", F.explode("profile").alias("gp", "share"))
        .groupBy("segment", "gp")
        .agg(F.sum("share").alias("total"))
        .join(segment_sizes, "segment")
        .select(
            "segment",
            "users",
            "gp",
            (F.col("total") / F.col("users")).alias("mean_share"),
        )
    )


def _collect_distinct_centroids(centroids: DataFrame) -> list[Row]:
    """Collect sorted, deduplicated centroids: ``segment``, ``digest``, squared norm ``length``."""
    mean = F.col("mean_share")
    digest = F.bit_xor(F.xxhash64("gp", F.round(mean, 9))).alias("digest")
    summaries = (
        centroids.groupBy("segment")
        .agg(digest, F.sum(mean * mean).alias("length"))
        .collect()
    )
    return sorted({row.digest: row for row in sorted(summaries, reverse=True)}.values())


def _get_fallback_centroids(profiles: DataFrame, segments: int) -> DataFrame:
    """Return the most frequent profiles as fallback centroids for empty segments."""
    top_profiles = _collect_most_frequent(
        profiles, F.sort_array(F.map_entries("profile")), segments
    )
    rows = [
        (segments + i, 0, *entry)
        for i, profile in enumerate(top_profiles)
        for entry in profile
    ]
    schema = "segment int, users bigint, gp string, mean_share double"
    return literal_rows(profiles.sparkSession, rows, schema)


def _assign_segments(
    profiles: DataFrame, centroids: DataFrame, selected_centroids: list[Row]
) -> DataFrame:
    """Set each profile's ``segment`` to the index of the nearest of ``selected_centroids``.

    The squared distances omit the profile's squared norm, which is the same for every centroid.
    """
    centroid_shares = (
        F.when(F.col("segment") == centroid.segment, F.col("mean_share"))
        for centroid in selected_centroids
    )
    means = centroids.groupBy("gp").agg(
        F.array(*map(F.max, centroid_shares)).alias("means")
    )

    def compute_distance(index: int) -> Column:
        product = (F.col("share") * F.col("means")[index] / _RESOLUTION).cast("bigint")
        return int(selected_centroids[index].length / _RESOLUTION) - 2 * F.zeroifnull(
            F.sum(product)
        )

    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return (
        profiles.withColumn("entries", F.map_entries("profile"))
        .select("aid", "entries", F.inline("entries").alias("gp", "share"))
        .join(broadcast_if_small(materialize(means, "means")), "gp")
        .groupBy("aid", "entries")
        .agg(
            F.array(*map(compute_distance, range(len(selected_centroids)))).alias(
                "distances"
            )
        )
        .select("aid", F.map_from_entries("entries"), nearest_index.cast("int"))
        .toDF("aid", "profile", "segment")
    )


def _fit_segments(profiles: DataFrame, segments: int, passes: int) -> DataFrame:
    """Run k-means on materialized profiles and add the ``segment`` column.

    Only one row per segment is ever collected to the driver.
    """
    top_categories = F.lit(
        _collect_most_frequent(profiles, _top_category(), segments - 1)
    ).cast("array<string>")
    initial_segment = F.array_position(top_categories, _top_category()).cast("int")
    players = profiles.withColumn("segment", initial_segment)
    previous_digests = []
    for _ in range(passes):
        centroids = materialize(_compute_centroids(players), "centres")
        selected_centroids = _collect_distinct_centroids(centroids)
        if [centroid.digest for centroid in selected_centroids] == previous_digests:
            break
        if len(selected_centroids) < segments:
            centroids = centroids.union(_get_fallback_centroids(profiles, segments))
            selected_centroids = _collect_distinct_centroids(centroids)[:segments]
        players = materialize(
            _assign_segments(profiles, centroids, selected_centroids), "segments"
        )
        previous_digests = [centroid.digest for centroid in selected_centroids]
    return players


@leaves_only_result
def segment_players(
    profiles: DataFrame, path: str, segments: int = 8, passes: int = 4
) -> DataFrame:
    """Cluster the profiles, and write each segment's ``users`` and ``mean_share`` per ``gp``.

    Returns:
        ``aid``, ``top_gp``, ``segment``, and the squared ``distance`` to the segment's centroid.
    """
    players = _fit_segments(materialize(profiles, "profiles"), segments, passes)
    shares = players.select("aid", "segment", F.explode("profile").alias("gp", "share"))
    share, mean = F.col("share"), F.col("mean_share")
    centroids = replace_table(_compute_centroids(players), path)
    # Profiles are sparse: start from the centroid's squared norm and adjust for their categories.
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("from_empty")
    )
    distance = F.greatest(F.col("from_empty") + F.col("correction"), F.lit(0.0))
    return (
        shares.join(centroids, ["segment", "gp"])
        .groupBy("aid", "segment")
        .agg(
            argmax_by(F.col("gp"), share).alias("top_gp"),
            F.sum(share * (share - 2 * mean)).alias("correction"),
        )
        .join(F.broadcast(squared_norms), "segment")
        .select("aid", "top_gp", "segment", distance.alias("distance"))
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the active players into eight segments by category preference."""
    profiles = build_category_profiles(Inputs(spark, data_dir, dated=False).runs)
    return segment_players(
        profiles, f"{create_scratch_folder(spark, 'model')}/segments"
    )
