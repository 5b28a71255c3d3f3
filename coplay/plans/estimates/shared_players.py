"""Set similarity join for games with largely the same players, such as series or repackaged copies.

No activity limit applies here, so a shared id may play every game and a popular game may have every
player. Two techniques bound the work. Bottom-k sampling represents each game by its lowest player
hashes, using the same hash for every game. Prefix filtering generates candidates: two sufficiently
similar games must share one of their less active players. An id with many games pairs only those
small enough for such ids alone to reach the threshold, using a tiled join spread across all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.operators.activity import select_game_plays
from coplay.operators.ordering import top_per_key
from coplay.operators.tiles import assign_join_tiles
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize

# Players with more games than this are heavy. A light player yields at most its square in pairs.
HEAVY_PLAYER_GAMES = 100

# For the heavy-player join: the ratio between adjacent size buckets, and the games per tile side.
SIZE_STEP = 1.05
TILE_GAMES = 256

# Minimum fraction of the expected shared players that a sample is assumed to contain. For 1,000
# players and an overlap of 0.27, this leaves a margin of about three standard errors.
SAMPLE_SLACK = 0.85


def sample_players(plays: DataFrame, min_players: int, sample_size: int) -> DataFrame:
    """Build a bottom-k ``sample`` of player hashes for each game with at least ``min_players``.

    Samples are sorted least active player first. ``busy`` counts the heavy players at the end.
    """
    hashed_plays = plays.distinct().select("pkgname", F.xxhash64("aid").alias("player"))
    hashed_plays = materialize(hashed_plays, "players")
    players_per_game = hashed_plays.groupBy("pkgname").agg(
        F.count("*").alias("players")
    )
    sampled_plays = materialize(
        top_per_key(hashed_plays, ["pkgname"], ["player"], sample_size).join(
            players_per_game.filter(F.col("players") >= min_players), "pkgname"
        ),
        "sampled",
    )
    # Count over all rows: within the samples, players shared by two games would look most active.
    games_per_player = materialize(
        hashed_plays.groupBy("player").count().filter(F.col("count") > 1), "loads"
    )
    sample_entry = F.struct(F.coalesce("count", F.lit(1)).alias("games"), "player")
    return (
        sampled_plays.join(games_per_player, "player", "left")
        .groupBy("pkgname", "players")
        .agg(
            F.sort_array(F.collect_list(sample_entry))["player"].alias("sample"),
            F.count_if(F.col("count") > HEAVY_PLAYER_GAMES).cast("int").alias("busy"),
        )
    )


def _explode_prefixes(
    games: DataFrame, side: str, suffix_fraction: float, min_suffix_length: int
) -> DataFrame:
    """Return one row per game (struct ``side``) and sampled ``player``, minus the most active."""
    sample_size = F.size("sample")
    suffix_length = F.greatest(
        F.floor(sample_size * suffix_fraction), F.lit(min_suffix_length), "busy"
    ).cast("int")
    scale = F.col("players") / sample_size
    game = F.struct(
        "players",
        "pkgname",
        scale.alias("scale"),
        (suffix_length * scale).alias("skipped"),
    )
    prefix = F.slice("sample", 1, sample_size - suffix_length)
    return games.withColumn(side, game).select(side, F.explode(prefix).alias("player"))


def busy_meetings(games: DataFrame, min_overlap: float, min_players: int) -> DataFrame:
    """Find game pairs (structs ``small``, ``large``) that may qualify on heavy players alone.

    Two games share at most their least active common player and the more active ones. This gives
    an upper bound, ``room``, on the player count of a game's partner.
    """
    player_count = F.col("players")
    sample_size = F.size("sample")
    sample_weight = F.when(
        player_count > sample_size, player_count / sample_size / SAMPLE_SLACK
    ).otherwise(1)
    max_shared = (F.col("busy") - F.col("place")) * sample_weight
    heavy_players = F.posexplode(
        F.slice("sample", sample_size - F.col("busy") + 1, sample_size)
    ).alias("place", "player")
    heavy_plays = games.select("*", heavy_players).select(
        "player",
        "players",
        F.struct("players", "pkgname").alias("game"),
        F.floor(max_shared * (1 + 1 / min_overlap) - player_count + 1e-9).alias("room"),
    )

    def get_size_bucket(count: Column) -> Column:
        return F.floor(F.log(SIZE_STEP, count))

    def explode_partner_buckets(
        side: str, other_side: str, min_size: Column, max_size: Column
    ) -> DataFrame:
        return heavy_plays.filter(min_size <= max_size).select(
            "player",
            F.col("game").alias(side),
            get_size_bucket(player_count).alias(f"{side}_class"),
            F.explode(
                F.sequence(get_size_bucket(min_size), get_size_bucket(max_size))
            ).alias(f"{other_side}_class"),
        )

    min_partner_size = F.greatest(
        F.floor(min_overlap * player_count), F.lit(max(min_players, 1))
    )
    small = explode_partner_buckets("small", "large", player_count, F.col("room"))
    large = explode_partner_buckets(
        "large", "small", min_partner_size, F.least(player_count, "room")
    )
    small, large = assign_join_tiles(
        small, large, ["player", "small_class", "large_class"], TILE_GAMES
    )
    return (
        small.join(large.hint("shuffle_hash"), "tile")
        .filter("small < large")
        .drop("tile")
    )


def find_candidate_pairs(
    games: DataFrame, min_overlap: float, min_players: int
) -> DataFrame:
    """Find candidate pairs among materialized games, as ``small`` and ``large`` by player count."""
    name_cols = [F.col(side)["pkgname"].alias(side) for side in ("small", "large")]
    light_pairs, heavy_pairs = (
        find_pairs(games, min_overlap, min_players).select(*name_cols)
        for find_pairs in (_find_light_player_pairs, busy_meetings)
    )
    return light_pairs.union(heavy_pairs).distinct()


def _find_light_player_pairs(
    games: DataFrame, min_overlap: float, min_players: int
) -> DataFrame:
    """Find game pairs that share a light player and may reach ``min_overlap``.

    At overlap t, two games share at least t/(1+t) of the sum of their player counts: at least
    twice that fraction of the smaller game, and t of the larger. Each side's prefix omits slightly
    less than this, so that a few chance matches within the prefixes do not produce a candidate.
    """
    min_shared_fraction = min_overlap / (1 + min_overlap)
    slack = SAMPLE_SLACK
    min_suffix_length = math.ceil(2 * min_shared_fraction * min_players) - 1
    small, large = F.col("small"), F.col("large")
    size_filter = (small < large) & (small["players"] >= min_overlap * large["players"])
    prefix_matches = (
        _explode_prefixes(
            games, "small", slack * 2 * min_shared_fraction, min_suffix_length
        )
        .join(
            _explode_prefixes(games, "large", slack * min_overlap, min_suffix_length),
            "player",
        )
        .filter(size_filter & (small["pkgname"] != large["pkgname"]))
        .groupBy(small, large)
        .count()
    )
    max_shared = F.col("count") * large["scale"] + F.greatest(
        small["skipped"], large["skipped"]
    )
    return prefix_matches.filter(
        max_shared >= min_shared_fraction * (small["players"] + large["players"])
    )


def find_overlapping_games(
    plays: DataFrame,
    min_overlap: float = 0.27,
    min_players: int = 5,
    sample_size: int = 1000,
) -> DataFrame:
    """Find game pairs whose estimated player Jaccard similarity is at least ``min_overlap``.

    The overlap is exact for games with up to ``sample_size`` players. For larger games its standard
    error is below 0.02, so the default threshold is 0.27 in order to find pairs at 0.3.

    Args:
        plays: Rows with ``aid`` and ``pkgname``; duplicates are ignored.
    """
    games = materialize(sample_players(plays, min_players, sample_size), "samples")
    candidates = (
        find_candidate_pairs(games, min_overlap, min_players)
        .join(
            games.drop("busy").toDF("small", "small_players", "small_sample"), "small"
        )
        .join(
            games.drop("busy").toDF("large", "large_players", "large_sample"), "large"
        )
    )
    # Up to the lower of the two hash cutoffs, both samples contain every player of their game.
    hash_cutoff = F.least(
        *(
            F.when(
                F.col(f"{side}_players") > sample_size, F.array_max(f"{side}_sample")
            )
            for side in ("small", "large")
        )
    )
    sample_union = F.filter(
        F.array_union("small_sample", "large_sample"),
        lambda player: F.col("cutoff").isNull() | (player <= F.col("cutoff")),
    )
    jaccard = F.size(F.array_intersect("small_sample", "large_sample")) / F.size(
        sample_union
    )
    small, large = (
        F.struct(F.col(side).alias("name"), F.col(f"{side}_players").alias("players"))
        for side in ("small", "large")
    )
    game1 = F.least(small, large)
    game2 = F.greatest(small, large)
    overlaps = candidates.withColumn("cutoff", hash_cutoff).select(
        game1["name"].alias("pkg1"),
        game2["name"].alias("pkg2"),
        game1["players"].alias("players1"),
        game2["players"].alias("players2"),
        jaccard.alias("overlap"),
    )
    # Materialize first: predicate pushdown into the join would intersect the samples twice.
    return materialize(overlaps, "overlaps").filter(F.col("overlap") >= min_overlap)


def approx_shared_player_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of games with largely the same players, including heavy users."""
    return find_overlapping_games(
        select_game_plays(Inputs(spark, data_dir, dated=False).runs)
    )
