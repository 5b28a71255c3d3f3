"""The two ranking inputs, popularity and pair sums, maintained incrementally from a run stream.

A new run can change the contribution of all of a user's earlier runs. The streams therefore store
a bounded history per user. For each user in a batch, they retract the old history's contribution
and add the new one. A batch reads only the history buckets of its own users, and appends deltas to
the aggregate tables without reading them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.exact_sum import NUM_LIMBS, combine_limbs, split_into_limbs
from coplay.functions.measures import affinity_score
from coplay.operators.activity import (
    filter_game_runs,
    group_runs_by_user,
    build_valid_histories,
)
from coplay.operators.cousage import to_ranking, neighbor_sort_order
from coplay.operators.groups import symmetrize_pairs
from coplay.operators.ordering import top_per_key
from coplay.operators.pairs import run_pairs
from coplay.rules import DEFAULT_RULES, LIST_LENGTH, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.keyed_table import AggregateTable, KeyedTable
from coplay.sources.workspace import materialize, create_scratch_folder
from coplay.streaming.runner import Progress, is_batch_merged, run_merge_stream

# Heavy users (more than ``max_runs`` runs) are stored with their ID and null runs.
_USERS_SCHEMA = "aid string, runs array<struct<uptime:bigint,app:string>>"

_SUM_PARTS = [f"part{limb_index}" for limb_index in range(NUM_LIMBS)]
_PAIR_MEASURES = ["row_pairs", *_SUM_PARTS]

# Updates a table given the batch users' old (``sign`` -1) and new (+1) histories, and the batch.
TableUpdater = Callable[[AggregateTable, DataFrame, DataFrame, Progress], None]


def _extend_histories(users: KeyedTable, batch: DataFrame, rules: Rules) -> DataFrame:
    """Return the old (``before``) and new (``runs``) histories of batch users not already heavy."""
    new_runs = materialize(group_runs_by_user(batch, rules), "arrived")
    empty_runs = F.array().cast(new_runs.schema["runs"].dataType)
    if users.is_new:
        return new_runs.withColumn("before", empty_runs)
    existing_users = users.lookup(new_runs).select(
        "aid", F.struct("runs").alias("stored")
    )
    stored = F.col("stored")
    all_runs = F.concat("before", "runs")
    histories = (
        new_runs.join(existing_users, "aid", "left")
        .withColumn(
            "before", F.when(stored.isNull(), empty_runs).otherwise(stored["runs"])
        )
        .filter(F.col("before").isNotNull())
        .select(
            "aid",
            "before",
            F.when(F.size(all_runs) <= rules.max_runs, all_runs).alias("runs"),
        )
    )
    return materialize(histories, "extended")


def _track_histories(
    runs: DataFrame,
    users_path: str,
    updaters: Mapping[AggregateTable, TableUpdater],
    rules: Rules,
    interval: str | None,
) -> None:
    """Maintain user histories from a stream of runs, updating each table on every batch."""
    users = KeyedTable(runs.sparkSession, users_path, _USERS_SCHEMA, ["aid"])
    signed_runs = F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "runs")).alias(
        "sign", "runs"
    )

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        histories = _extend_histories(users, batch, rules)
        for table, updater in updaters.items():
            if not is_batch_merged(table, progress):
                updater(table, histories.select(signed_runs), batch, progress)
        # Commit the histories last so that a replayed batch still reads the previous state.
        users.merge(histories, progress)

    game_runs = filter_game_runs(runs, rules).select("aid", "pkgname", "uptime", "gp")
    run_merge_stream(users, game_runs, merge_batch, interval)


def _open_sum_table(
    spark: SparkSession, path: str, keys: Sequence[str], measures: Sequence[str]
) -> AggregateTable:
    """Open a table of integer sums per key. The first measure counts rows; 0 deletes the key."""
    schema = ", ".join(
        [*(f"{k} string" for k in keys), *(f"{name} bigint" for name in measures)]
    )
    aggregates = [F.sum(name).alias(name) for name in measures]
    return AggregateTable(
        spark, path, schema, keys, aggregates, lambda _: F.col(measures[0]) == 0
    )


def _open_popularity_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    return _open_sum_table(spark, f"{output_dir}/popularity", ["pkgname"], ["num"])


def _update_popularity(
    table: AggregateTable, users: DataFrame, batch: DataFrame, progress: Progress
) -> None:
    user_deltas = users.select(F.explode("runs.app"), "sign")
    anonymous_deltas = batch.filter(F.col("aid").isNull()).select("pkgname", F.lit(1))
    table.add(user_deltas.union(anonymous_deltas).toDF("pkgname", "num"), progress)


def _open_pair_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    return _open_sum_table(
        spark, f"{output_dir}/pair_sums", ["pkg1", "pkg2"], _PAIR_MEASURES
    )


def _update_pairs(
    rules: Rules,
    table: AggregateTable,
    users: DataFrame,
    _batch: DataFrame,
    progress: Progress,
) -> None:
    signed_limbs = [
        F.col("sign") * limb for limb in split_into_limbs(F.col("contribution"))
    ]
    pairs = run_pairs(build_valid_histories(users, rules))
    deltas = pairs.select("app1", "app2", "sign", *signed_limbs).toDF(
        *table.keys, *_PAIR_MEASURES
    )
    table.add(deltas, progress)


def _read_pairs(table: AggregateTable) -> DataFrame:
    pair_sum = combine_limbs([F.col(name) for name in _SUM_PARTS]).alias("pair_sum")
    return table.read().select("pkg1", "pkg2", "row_pairs", pair_sum)


def track_popularity(
    runs: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each game's ``num`` from a stream of runs, retracting users who become heavy."""
    table = _open_popularity_table(runs.sparkSession, output_dir)
    _track_histories(
        runs, f"{table.path}_users", {table: _update_popularity}, rules, interval
    )
    return table.read()


def track_pair_sums(
    runs: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``row_pairs`` and ``pair_sum`` for every game pair from a stream of runs.

    The sums are stored as integers, so results are bit-identical regardless of batch boundaries.
    """
    table = _open_pair_table(runs.sparkSession, output_dir)
    updaters = {table: partial(_update_pairs, rules)}
    _track_histories(runs, f"{table.path}_users", updaters, rules, interval)
    return _read_pairs(table)


def refresh_neighbors(
    runs: DataFrame,
    output_dir: str,
    limit: int = LIST_LENGTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Process available runs and return each game's top ``limit`` neighbors, excluding itself.

    The result matches the batch job, but runs processed by an earlier call are not read again.
    """
    spark = runs.sparkSession
    state_dir = f"{output_dir}/cousage"
    games = _open_popularity_table(spark, state_dir)
    pairs = _open_pair_table(spark, state_dir)
    updaters = {games: _update_popularity, pairs: partial(_update_pairs, rules)}
    _track_histories(runs, f"{state_dir}/users", updaters, rules, interval=None)
    popularity = materialize(games.read(), "popularity")
    scored_pairs = (
        _read_pairs(pairs)
        .join(popularity.toDF("pkg1", "num1"), "pkg1")
        .join(popularity.toDF("pkg2", "num2"), "pkg2")
        .withColumn(
            "value", affinity_score(F.col("pair_sum"), F.col("num1"), F.col("num2"))
        )
    )
    directed_pairs = symmetrize_pairs(scored_pairs, {"pkg1": "pkg2"}, self_copies=0)
    return to_ranking(
        top_per_key(directed_pairs, ["pkg1"], neighbor_sort_order(rules), limit)
    )


def stream_game_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's popularity from the stream of runs."""
    runs = Inputs(spark, data_dir).stream("app_runs")
    return track_popularity(runs, create_scratch_folder(spark, "stream"))


def stream_pair_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-usage sum of every game pair from the stream of runs."""
    runs = Inputs(spark, data_dir).stream("app_runs")
    return track_pair_sums(runs, create_scratch_folder(spark, "stream"))


def stream_game_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's top 20 neighbors, excluding itself, from the stream of runs."""
    runs = Inputs(spark, data_dir).stream("app_runs")
    return refresh_neighbors(runs, create_scratch_folder(spark, "stream"))
