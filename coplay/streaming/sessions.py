"""Incremental sessionization of a stream of game runs into play sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.uptime import parse_uptime
from coplay.operators.activity import filter_game_runs
from coplay.operators.lookups import broadcast_if_small
from coplay.operators.sessions import with_session_start
from coplay.operators.skew import per_key
from coplay.rules import DEFAULT_RULES, SESSION_GAP, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.keyed_table import KeyedTable
from coplay.sources.workspace import materialize, create_scratch_folder
from coplay.streaming.runner import Progress, is_batch_merged, run_merge_stream

_SESSION_KEYS = ["aid", "first_uptime"]
_SPAN_SCHEMA = "aid string, first_uptime bigint, last_uptime bigint, runs bigint"

# With the default 30-minute gap, a period (the range join's time bucket) is a little over a day.
_GAPS_PER_PERIOD = 64


def _find_adjacent_session_plays(
    plays: KeyedTable, new_runs: DataFrame, max_gap: int
) -> DataFrame:
    """Return the stored plays of only those sessions within ``max_gap`` of a new run.

    The join key is the user and a coarse time bucket, which avoids re-sorting the full history of
    a shared ID. Sessions only grow, so even stale row versions identify the right sessions.
    """

    def explode_periods(start_col: str, end_col: str) -> Column:
        length = _GAPS_PER_PERIOD * (max_gap + 1)
        return F.explode(
            F.expr(f"sequence({start_col} div {length}, {end_col} div {length})")
        )

    since = F.coalesce(
        F.try_subtract(F.min("first_uptime"), F.lit(max_gap)), F.lit(-(2**63))
    )
    until = F.coalesce(
        F.try_add(F.max("first_uptime"), F.lit(max_gap)), F.lit(2**63 - 1)
    )
    run_groups = new_runs.groupBy(
        "aid", F.expr(f"first_uptime div {max_gap + 1}").alias("burst")
    )
    ranges = run_groups.agg(since.alias("since"), until.alias("until"))
    ranges = materialize(
        ranges.withColumn("period", explode_periods("since", "until")), "reach"
    )
    overlapping = (
        plays.versions_near(ranges)
        .withColumn("period", explode_periods("first_uptime", "last_uptime"))
        .join(broadcast_if_small(ranges), ["aid", "period"])
        .filter("first_uptime <= until AND last_uptime >= since")
    )
    return plays.lookup(
        materialize(overlapping.select(*_SESSION_KEYS).distinct(), "touched")
    )


def _sessionize_plays(max_gap: int, pieces: DataFrame, hot: bool) -> DataFrame:
    """Sessionize new runs and stored plays, returning one row per session and game.

    ``changed`` flags rows that differ from the stored ones. A stored play whose session now
    starts earlier also emits a tombstone (null ``runs``) under its old key.
    """
    start = F.col("first_uptime")
    session_start = F.col("session")
    is_new = F.col("is_new")
    is_rekeyed = ~is_new & (start != session_start)
    starts = F.when(is_rekeyed, F.array(session_start, start)).otherwise(
        F.array(session_start)
    )
    return (
        with_session_start(pieces, max_gap, hot)
        .withColumn("changed", is_new | is_rekeyed)
        .withColumn("first_uptime", F.explode(starts))
        .groupBy(*_SESSION_KEYS, "pkgname")
        .agg(
            F.max("last_uptime").alias("last_uptime"),
            F.sum(F.when(start == session_start, F.col("runs"))).alias("runs"),
            F.bool_or("changed").alias("changed"),
        )
    )


def _summarize_changed_sessions(plays: DataFrame) -> DataFrame:
    """Aggregate plays by session, keeping the sessions with at least one changed play."""
    sessions = plays.groupBy(*_SESSION_KEYS).agg(
        F.max("last_uptime").alias("last_uptime"),
        F.sum("runs").alias("runs"),
        F.count("runs").alias("games"),
        F.bool_or("changed").alias("changed"),
    )
    return sessions.filter("changed")


def track_sessions(
    runs: DataFrame,
    output_dir: str,
    max_gap: int = SESSION_GAP,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each user's sessions: consecutive game runs at most ``max_gap`` apart.

    Plays (one row per session and game) are stored alongside the sessions, so that the distinct
    game count stays exact when a late run merges two sessions.
    """
    spark = runs.sparkSession
    is_tombstone = F.col("runs").isNull()
    sessions = KeyedTable(
        spark, f"{output_dir}/sessions", f"{_SPAN_SCHEMA}, games bigint", _SESSION_KEYS
    )
    schema = f"{_SPAN_SCHEMA}, pkgname string"
    keys = [*_SESSION_KEYS, "pkgname"]
    plays = KeyedTable(spark, f"{output_dir}/plays", schema, keys, bucket_by=["aid"])
    span_columns = {
        "last_uptime": F.col("first_uptime"),
        "runs": F.lit(1),
        "is_new": F.lit(True),
    }

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        spans = materialize(batch, "arrived").withColumns(span_columns)
        if not plays.is_new:
            stored_plays = _find_adjacent_session_plays(plays, spans, max_gap)
            spans = spans.unionByName(stored_plays.withColumn("is_new", F.lit(False)))
            spans = materialize(spans, "pieces")
        sessionized = materialize(
            per_key(spans, ["aid"], partial(_sessionize_plays, max_gap)), "plays"
        )
        # Commit the plays last so that a replayed batch derives the same changes from them.
        if not is_batch_merged(sessions, progress):
            sessions.merge(
                _summarize_changed_sessions(sessionized), progress, is_tombstone
            )
        plays.merge(sessionized.filter("changed"), progress, is_tombstone)

    uptime = parse_uptime(F.col("uptime")).alias("first_uptime")
    valid_runs = filter_game_runs(runs, rules).select("aid", "pkgname", uptime).dropna()
    run_merge_stream(plays, valid_runs, merge_batch, interval)
    return sessions.read()


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's play sessions from the stream of runs."""
    runs = Inputs(spark, data_dir).stream("app_runs")
    return track_sessions(runs, create_scratch_folder(spark, "stream"))
