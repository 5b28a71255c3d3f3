"""Tests that approximate queries stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from coplay.plans import estimates
from coplay.plans.estimates.distinct_users import (
    estimate_players_between,
    write_daily_player_sketches,
)
from coplay.plans.estimates.shared_players import (
    busy_meetings,
    find_candidate_pairs,
    find_overlapping_games,
    sample_players,
)
from coplay.sources.workspace import materialize
from tests.compare import sql_rows
from tests.tables import LAST_DAY, make_df


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, folder):
    exact_sql = """
        SELECT o.pkg, wave, count(DISTINCT aid) FILTER (rn <= wave)
        FROM (SELECT pkg, unnest([20, 40, 100, 200]) AS wave FROM advertised) o
        LEFT JOIN list_matches USING (pkg) GROUP BY ALL
    """
    expected = {(pkg, wave): users for pkg, wave, users in sql_rows(folder, exact_sql)}
    rows = estimates.approx_offer_reach(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for pkg, wave, users in rows:
        assert users == pytest.approx(expected[pkg, wave], rel=0.05)


def test_rolling_players_are_within_five_percent(spark, folder):
    exact_sql = """
        WITH known AS (FROM game_rows WHERE aid NOT NULL AND pkgname NOT NULL)
        SELECT pkgname, d.dt, count(*) FILTER (k.dt = d.dt), count(DISTINCT aid)
        FROM (SELECT DISTINCT pkgname, dt FROM known) d JOIN known k USING (pkgname)
        WHERE d.dt - k.dt BETWEEN 0 AND 6 GROUP BY ALL
    """
    expected = {row[:2]: row[2:] for row in sql_rows(folder, exact_sql)}
    rows = estimates.approx_rolling_players(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        runs, players = expected[row[:2]]
        assert (row.runs, row.players_7d) == (runs, pytest.approx(players, rel=0.05))


def test_daily_sketches_are_compact_and_merge_across_date_range(spark, output):
    for days_ago in range(3):
        players = spark.range(days_ago * 50_000, days_ago * 50_000 + 100_000)
        constants = {
            "pkgname": "a",
            "gp": "game_",
            "dt": LAST_DAY - timedelta(days_ago),
        }
        runs = players.select(F.col("id").cast("string").alias("aid"))
        runs = runs.withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        )
        sketches = write_daily_player_sketches(runs, output)
    assert all(len(row.sketch) < 17_000 for row in sketches.collect())
    estimate = (
        estimate_players_between(sketches, LAST_DAY - timedelta(1), LAST_DAY)
        .first()
        .players
    )
    assert estimate == pytest.approx(150_000, rel=0.03)


def test_gap_percentiles_are_within_rank_error(spark, folder):
    gaps = sorted(gap for (gap,) in sql_rows(folder, "SELECT gap FROM run_pairs"))
    rows = sorted(estimates.approx_uptime_gap_quantiles(spark, folder).collect())
    assert [(row.pct, row.row_pairs) for row in rows] == [
        (pct, len(gaps)) for pct in range(1, 100)
    ]
    assert [row.gap for row in rows] == sorted(row.gap for row in rows)
    for row in rows:
        assert bisect_left(gaps, row.gap) / len(gaps) <= row.pct / 100 + 0.002
        assert bisect_right(gaps, row.gap) / len(gaps) >= row.pct / 100 - 0.002


def test_top_neighbors_have_high_recall_and_never_overestimate_scores(spark, folder):
    expected = {row[:2]: row[2:] for row in sql_rows(folder, "FROM related")}
    rows = estimates.approx_top_neighbors(spark, folder).collect()
    for row in rows:
        assert -1e-9 <= expected[row[:2]][0] - row.value <= 0.1 and row.rn <= 20
    top_pairs = {
        pair for pair, (value, rn) in expected.items() if value >= -3 and rn <= 20
    }
    assert len(top_pairs & {row[:2] for row in rows}) >= 0.98 * len(top_pairs) > 0


def test_player_overlap_is_exact_for_small_games(spark, folder):
    exact_sql = """
        WITH played AS (
            SELECT *, count(*) OVER (PARTITION BY pkgname) AS players
            FROM (SELECT DISTINCT aid, pkgname FROM game_rows WHERE aid NOT NULL)
            QUALIFY players >= 5
        )
        SELECT x.pkgname, y.pkgname, x.players, y.players,
               count(*) / (x.players + y.players - count(*)) AS overlap
        FROM played x JOIN played y ON x.aid = y.aid AND x.pkgname < y.pkgname
        GROUP BY 1, 2, 3, 4 HAVING overlap >= 0.27
    """
    actual = estimates.approx_shared_player_pairs(spark, folder).collect()
    assert sorted(map(tuple, actual)) == sorted(sql_rows(folder, exact_sql))


def test_player_overlap_is_estimated_from_samples_for_large_games(spark):
    players = {
        "hit": range(9000),
        "sequel": range(4000, 12000),
        "spin-off": range(3000),
        "small": range(950),
        "rival": range(10500, 20000),
    }
    rows = [
        (f"user-{user_id}", name)
        for name, user_ids in players.items()
        for user_id in user_ids
    ]
    actual = find_overlapping_games(
        make_df(spark, rows, "aid string, pkgname string")
    ).collect()
    expected = {
        ("hit", "sequel"): 5 / 12,
        ("hit", "spin-off"): 1 / 3,
        ("small", "spin-off"): 0.317,
    }
    assert {row[:2]: row.overlap for row in actual} == pytest.approx(expected, abs=0.05)
    assert all(
        row[2:4] == (len(players[row.pkg1]), len(players[row.pkg2])) for row in actual
    )


def test_overlapping_pairs_have_high_recall_for_many_large_games(spark):
    # Game 2n shares just over 30% of its players with game 2n + 1; six ids appear in every game.
    sizes = [(1100 + 40 * n, int((1100 + 40 * n) * (1 + n % 5 / 2))) for n in range(40)]
    id_ranges = []
    for n, (small_size, large_size) in enumerate(sizes):
        first_id = (
            10**6 * n + small_size - math.ceil(0.3 / 1.3 * (small_size + large_size))
        )
        id_ranges += [(f"{n}a", 10**6 * n, small_size), (f"{n}b", first_id, large_size)]
    games = make_df(spark, id_ranges, "pkgname string, first bigint, size bigint")
    aid_expr = (
        "explode(concat(sequence(first, first + size - 1), sequence(-6L, -1L))) AS aid"
    )
    actual = find_overlapping_games(games.selectExpr(aid_expr, "pkgname")).collect()
    assert len(actual) >= 0.9 * len(sizes)
    assert all(
        row.pkg1[:-1] == row.pkg2[:-1] and abs(row.overlap - 0.3) < 0.1
        for row in actual
    )


def games_with_shared_ids(spark, shared, own):
    rows = [(f"shared-{n}", f"g{game}") for game in range(300) for n in range(shared)]
    rows += [(f"own-{game}-{n}", f"g{game}") for game in range(300) for n in range(own)]
    games = sample_players(make_df(spark, rows, "aid string, pkgname string"), 5, 1000)
    return materialize(games, "samples")


@pytest.mark.parametrize(("shared", "own"), [(2, 3), (3, 5), (6, 9)])
def test_hot_key_pairs_below_overlap_threshold_are_pruned(spark, shared, own):
    games = games_with_shared_ids(spark, shared, own)
    assert (
        busy_meetings(games, 0.27, 5).isEmpty()
        and find_candidate_pairs(games, 0.27, 5).isEmpty()
    )


def test_hot_key_pairs_are_distributed_across_all_partitions(spark, monkeypatch):
    monkeypatch.setattr("coplay.plans.estimates.shared_players.TILE_GAMES", 40)
    games = games_with_shared_ids(spark, shared=3, own=2)
    partition_sizes = dict(
        busy_meetings(games, 0.27, 5).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < sum(partition_sizes.values()) / 4
    )
    assert find_candidate_pairs(games, 0.27, 5).count() == 300 * 299 // 2
