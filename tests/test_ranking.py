"""Tests for the ranking logic and job, using a handcrafted table that covers every rule."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coplay import Rules
from coplay.operators.apps import app_id
from coplay.operators.cousage import CoUsage
from coplay.plans.ranking.follow_ups import rank_follow_ups
from coplay.plans.ranking.job import run_ranking_job
from coplay.plans.ranking.retention import build_retention_cohorts
from coplay.sources.inputs import Inputs
from coplay.sources.schemas import InputError, schema_of
from tests.compare import assert_same_rows
from tests.plans import recorded_plans
from tests.tables import (
    MALFORMED_UPTIMES,
    make_edge_case_tables,
    make_df,
    game,
    write_tables,
)

RUNS = [
    *(
        game("ordinary", name, uptime)
        for name, uptime in [("a", 10), ("b", 12), ("c", 10)]
    ),
    *(game("repeats", "a", uptime) for uptime in (5, 7)),
    game("single", "b", 1),
    *(game("no-uptime", name, uptime) for name, uptime in [("a", None), ("b", 3)]),
    *(game("no-name", name, uptime) for name, uptime in [(None, 3), ("c", 4)]),
    *(
        game("mixed", name, 9, gp)
        for name, gp in zip("bza", ["game_rpg", "tool", "game_"])
    ),
    *(game("boundary", "d", uptime) for uptime in range(50)),
    *(game("heavy", "e", uptime) for uptime in range(51)),
    *(game("busiest", "fg"[uptime % 2], uptime) for uptime in range(49)),
    *(game(None, name, uptime) for name, uptime in [("a", 1), ("b", 2)]),
    *(game("near-misses", "h", 1, gp) for gp in ("x_game_a", "Game_a", None, "game")),
]

RANKING = [
    ("a", "b", -0.315387204, 1),
    ("a", "c", -0.319230391, 2),
    ("a", "a", -0.933901269, 3),
    ("a", "a", -0.933901269, 4),
    ("b", "a", -0.315387204, 1),
    ("b", "c", -0.756761023, 2),
    ("c", "a", -0.319230391, 1),
    ("c", "b", -0.756761023, 2),
    ("f", "g", 0.228304873, 1),
    ("f", "f", -0.172120189, 2),
    ("f", "f", -0.172120189, 3),
    ("g", "f", 0.228304873, 1),
    ("g", "g", -0.179273837, 2),
    ("g", "g", -0.179273837, 3),
]


def round_scores(ranking):
    return ranking.withColumn("value", F.round("value", 9))


def make_cousage(spark, rows, **rules):
    return CoUsage.of(make_df(spark, rows, schema_of("app_runs")), Rules(**rules))


def compute_reference_ranking(rows):
    by_user = defaultdict(list)
    weights = Counter()
    popularity = Counter()
    neighbors = defaultdict(list)
    for aid, name, uptime, gp, _ in rows:
        if gp and gp.startswith("game_"):
            ts = None if uptime in [None, *MALFORMED_UPTIMES] else int(uptime)
            by_user[aid].append((name, ts))
    for aid, runs in by_user.items():
        if aid is None or len(runs) <= 50:
            popularity.update(name for name, _ in runs)
        if aid is not None and 1 < len(runs) < 50:
            valid_runs = sorted(run for run in runs if None not in run)
            for (app, ts), (other, other_ts) in combinations(valid_runs, 2):
                weights[app, other] += (
                    1 / math.log10(1 + len(valid_runs)) / (1 + abs(ts - other_ts))
                )
    for (app, other), weight in weights.items():
        score = math.log10(weight / math.sqrt(popularity[app] * popularity[other]))
        neighbors[app].append((-round(score, 6), other, score))
        neighbors[other].append((-round(score, 6), app, score))
    return [
        (name, other, score, rn)
        for name, entries in neighbors.items()
        for rn, (_, other, score) in enumerate(sorted(entries), 1)
    ]


@pytest.mark.parametrize("cache", [False, True])
def test_job_writes_expected_ranking_and_counts_pairs(spark, tmp_path, output, cache):
    path = write_tables(tmp_path, app_runs=RUNS) + "/app_runs.parquet"
    with recorded_plans(spark) as plans:
        result = run_ranking_job(spark, path, output, cache=cache)
    scan_plans = [plan for plan in plans if re.search(r"FileScan parquet \[aid#", plan)]
    assert ["InMemoryTableScan" in plan for plan in scan_plans] == [cache, cache]
    assert (result.row_pairs, result.malformed_uptimes) == (3 + 1 + 1 + 1176, 0)
    assert_same_rows(round_scores(result.ranking), RANKING)
    assert_same_rows(round_scores(spark.read.orc(output)), RANKING)


def test_job_reads_extensionless_orc_with_numeric_uptime_and_no_dt(
    spark, tmp_path, output
):
    runs = make_df(spark, RUNS, schema_of("app_runs")).drop("dt")
    runs.withColumn("uptime", F.col("uptime").cast("bigint")).write.orc(
        str(tmp_path / "written")
    )
    (tmp_path / "runs").mkdir()
    for i, file in enumerate((tmp_path / "written").glob("*.orc")):
        (tmp_path / "runs" / f"{i:06}_0").write_bytes(file.read_bytes())
    spark.range(3).write.orc(output)
    result = run_ranking_job(spark, str(tmp_path / "runs"), output)
    assert_same_rows(round_scores(result.ranking), RANKING)


def test_malformed_uptimes_are_counted_and_raise_in_strict_mode(
    spark, tmp_path, output
):
    rows = [game("u", "a", uptime) for uptime in [1, 2, *MALFORMED_UPTIMES]]
    path = write_tables(tmp_path, app_runs=rows) + "/app_runs.parquet"
    with pytest.raises(InputError, match=f"{len(MALFORMED_UPTIMES)} game runs"):
        run_ranking_job(spark, path, output, strict=True)
    assert not Path(output).exists()
    result = run_ranking_job(spark, path, output)
    assert (result.row_pairs, result.malformed_uptimes) == (1, len(MALFORMED_UPTIMES))


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    folder = write_tables(tmp_path, app_runs=RUNS)
    with pytest.raises(InputError, match="overlaps"):
        run_ranking_job(spark, f"{folder}/app_runs.parquet", folder)


def test_anonymous_runs_count_toward_popularity_without_limit(spark):
    usage = make_cousage(spark, RUNS + [game(None, "a", 1)] * 51)
    assert dict(usage.popularity.collect()) == {
        "a": 57,
        "b": 5,
        "c": 2,
        "d": 50,
        "f": 25,
        "g": 24,
    }


@pytest.mark.parametrize(
    ("self_pairs", "copies"), [("twice", 2), ("once", 1), ("drop", 0)]
)
def test_self_pairs_rule_controls_self_pair_row_count(spark, self_pairs, copies):
    usage = make_cousage(spark, RUNS, self_pairs=self_pairs)
    first_self_rank = {"a": 3, "f": 2, "g": 2}
    expected = [
        row
        for row in RANKING
        if row[0] != row[1] or row[3] < first_self_rank[row[0]] + copies
    ]
    assert_same_rows(round_scores(usage.ranking()), expected)
    apps = make_df(spark, zip(["a", "a", "f", None, "unknown"]), "pkg string")
    assert_same_rows(
        round_scores(usage.top(9, apps)), [row for row in expected if row[0] in "af"]
    )


def test_app_ids_are_reseeded_on_hash_collision(spark, monkeypatch):
    def collide_on_first_seed(name, seed):
        return app_id(F.length(name) if seed == 0 else name, seed)

    monkeypatch.setattr("coplay.operators.apps.app_id", collide_on_first_seed)
    usage = make_cousage(spark, RUNS)
    assert usage.games.seed == 1
    assert_same_rows(round_scores(usage.ranking()), RANKING)


def test_unknown_app_with_colliding_id_has_no_neighbors(spark, monkeypatch):
    def case_insensitive_app_id(name, seed):
        return app_id(F.lower(name), seed)

    monkeypatch.setattr("coplay.operators.apps.app_id", case_insensitive_app_id)
    neighbors = make_cousage(spark, RUNS).top(
        9, make_df(spark, zip(["A", "b"]), "pkg string")
    )
    assert_same_rows(round_scores(neighbors), [row for row in RANKING if row[0] == "b"])


def test_category_pattern_filters_runs(spark):
    usage = make_cousage(spark, RUNS, category_pattern="(?i)game_a$")
    assert dict(usage.popularity.collect()) == {"h": 2}


@pytest.mark.parametrize("partitions", [1, 13])
def test_sliced_ranking_matches_reference(spark, awkward, many_slices, partitions):
    ranking = CoUsage.of(Inputs(spark, awkward).runs.repartition(partitions)).ranking()
    assert_same_rows(
        ranking, compute_reference_ranking(make_edge_case_tables()["app_runs"])
    )


@pytest.mark.parametrize(
    "rules",
    [{"min_runs": 0}, {"max_runs": 2}, {"max_runs": 1000}, {"self_pairs": "thrice"}],
)
def test_rejects_invalid_rules(rules):
    with pytest.raises(ValueError):
        Rules(**rules)


def test_follow_ups_are_directed_and_count_distinct_users(spark):
    histories = {
        "twice": [("a", 0), ("b", 10), ("b", 20)],
        "just-in-time": [("a", 0), ("b", 1800)],
        "too-late": [("a", 0), ("b", 1801)],
        "backwards": [("b", 0), ("a", 5)],
        "at-once": [("a", 7), ("c", 7)],
    }
    rows = [
        game(aid, name, uptime)
        for aid, runs in histories.items()
        for name, uptime in runs
    ]
    follow_ups = rank_follow_ups(make_cousage(spark, rows))
    assert_same_rows(follow_ups, [("a", "b", 2, 1, 1), ("b", "a", 1, 2, 1)])


def test_cohort_retains_player_until_last_active_day(spark):
    def end_of_day_ts(day):
        return int(datetime(2025, 3, day, 23, 59, 59, tzinfo=timezone.utc).timestamp())

    visits = {
        "loyal": [27, 28, 28, 30],
        "skips": [28, 30],
        "brief": [28, 29],
        "late": [30, 31],
    }
    rows = [
        game(aid, "a", end_of_day_ts(day))
        for aid, days in visits.items()
        for day in days
    ]
    rows.append(game("first-load", "tool", 0, "tool", date(2025, 3, 28)))
    cohorts = build_retention_cohorts(make_df(spark, rows, schema_of("app_runs")))
    expected = [(28, 0, 3, 3, 3), (28, 1, 3, 1, 3), (28, 2, 3, 2, 2), (30, 0, 1, 1, 1)]
    days = cohorts.withColumn("cohort_day", F.day("cohort_day"))
    assert_same_rows(days.drop("pkgname", "retention"), expected)
