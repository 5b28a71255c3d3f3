"""Test that streaming results match batch results across row orders, micro-batches and restarts."""

import random
import re
from datetime import datetime

import pytest

from coplay import streaming
from coplay.operators.audience import audience, offer_lists
from coplay.operators.skew import per_key
from coplay.sources.inputs import Inputs
from coplay.sources.schemas import InputError, schema_of
from coplay.streaming.clicks import track_click_matches
from coplay.streaming.cousage import (
    refresh_neighbors,
    track_pair_sums,
    track_popularity,
)
from coplay.streaming.membership import track_membership
from coplay.streaming.rates import track_audience_rates, track_hourly_rates
from coplay.streaming.sessions import track_sessions
from tests.compare import assert_same_rows
from tests.plans import recorded_plans
from tests.tables import LAST_DAY, make_df, game, write_tables


@pytest.fixture(scope="module")
def streams(spark, awkward):
    static_inputs = Inputs(spark, awkward)
    offers = static_inputs.offers
    lists = offer_lists(static_inputs.runs, static_inputs.offers)
    members = audience(static_inputs.installs, lists)
    return {
        "stream_hourly_offer_rates": lambda inputs, output: track_hourly_rates(
            inputs.ad_streams(), offers, output
        ),
        "stream_audience_rates": lambda inputs, output: track_audience_rates(
            inputs.ad_streams(), offers, members, output
        ),
        "stream_audience_membership": lambda inputs, output: track_membership(
            inputs.stream("device_installs"), lists, output
        ),
        "stream_game_popularity": lambda inputs, output: track_popularity(
            inputs.stream("app_runs"), output
        ),
        "stream_pair_sums": lambda inputs, output: track_pair_sums(
            inputs.stream("app_runs"), output
        ),
        "stream_game_neighbors": lambda inputs, output: refresh_neighbors(
            inputs.stream("app_runs"), output
        ),
        "stream_click_show_match": lambda inputs, output: track_click_matches(
            inputs.ad_streams("show", "click"), output
        ),
        "stream_play_sessions": lambda inputs, output: track_sessions(
            inputs.stream("app_runs"), output
        ),
    }


@pytest.fixture
def arriving(spark, tmp_path):
    return Inputs(spark, str(tmp_path / "arriving"), files_per_batch=1)


def test_retracts_pairs_at_50_runs_and_popularity_at_51(arriving, output):
    def process_batch(batch_id, rows):
        write_tables(arriving.folder, batch_id, app_runs=rows)
        pairs = track_pair_sums(arriving.stream("app_runs"), output).collect()
        popularity = track_popularity(arriving.stream("app_runs"), output).collect()
        return {(row.pkg1, row.pkg2): row.row_pairs for row in pairs}, dict(popularity)

    assert process_batch(0, [game("u", "a", uptime) for uptime in range(49)]) == (
        {("a", "a"): 1176},
        {"a": 49},
    )
    assert process_batch(1, [game("u", None, None)]) == ({}, {"a": 49, None: 1})
    assert process_batch(2, [game("u", "a", 1)]) == ({}, {})


def test_late_run_merges_two_sessions(arriving, output):
    write_tables(arriving.folder, 0, app_runs=[game("u", "a", 0), game("u", "a", 3600)])
    assert track_sessions(arriving.stream("app_runs"), output).count() == 2
    write_tables(arriving.folder, 1, app_runs=[game("u", "b", 1800)])
    assert_same_rows(
        track_sessions(arriving.stream("app_runs"), output), [("u", 0, 3600, 3, 2)]
    )


def test_late_show_matches_clicks_from_earlier_and_later_batches(arriving, output):
    def process_batch(batch_id, table, event_ts):
        write_tables(
            arriving.folder, batch_id, **{table: [("u", "a", event_ts, LAST_DAY)]}
        )
        matches = track_click_matches(arriving.ad_streams("show", "click"), output)
        return [row.show_ts for row in matches.collect()]

    show_ts = datetime(2025, 3, 20, 23, 30)
    assert process_batch(0, "ad_clicks", datetime(2025, 3, 21, 0, 30)) == [None]
    assert process_batch(1, "ad_shows", show_ts) == [show_ts]
    assert process_batch(2, "ad_clicks", datetime(2025, 3, 21, 0, 10)) == [
        show_ts,
        show_ts,
    ]


def test_new_run_for_hot_key_recomputes_only_adjacent_sessions(
    arriving, output, monkeypatch
):
    write_tables(
        arriving.folder, 0, app_runs=[game("u", "a", 3000 * n) for n in range(2000)]
    )
    track_sessions(arriving.stream("app_runs"), output)
    input_row_counts = []

    def per_key_spy(df, *args):
        input_row_counts.append(df.count())
        return per_key(df, *args)

    monkeypatch.setattr("coplay.streaming.sessions.per_key", per_key_spy)
    write_tables(arriving.folder, 1, app_runs=[game("u", "b", 301_500)])
    sessions = track_sessions(arriving.stream("app_runs"), output)
    assert input_row_counts == [3] and sessions.count() == 1999
    assert_same_rows(sessions.filter("runs > 1"), [("u", 300_000, 303_000, 3, 2)])


def test_small_batch_scans_one_history_bucket_and_no_pair_sums(spark, arriving, output):
    runs = [game(f"u{n}", f"g{n % 7 + k}", k) for n in range(200) for k in range(2)]
    write_tables(arriving.folder, 0, app_runs=runs)
    track_pair_sums(arriving.stream("app_runs"), output)
    write_tables(arriving.folder, 1, app_runs=[game("u1", "new", 5)])
    with recorded_plans(spark) as plans:
        track_pair_sums(arriving.stream("app_runs"), output)
    [scan] = re.findall(r"FileScan .*_deleted.*", "\n".join(plans))
    assert "[aid#" in scan and "(1 paths)" in scan


def test_stream_validates_input_schema_like_batch(spark, arriving, output):
    path = f"{arriving.folder}/app_runs"
    runs = make_df(spark, [game("u", "a", 1), game("u", "b", 1)], schema_of("app_runs"))
    runs.withColumnRenamed("aid", "device").write.parquet(path)
    with pytest.raises(InputError, match="column aid is missing"):
        arriving.stream("app_runs")
    runs.withColumn("uptime", runs.uptime.cast("bigint")).write.parquet(
        path, "overwrite", "dt"
    )
    pairs = track_pair_sums(arriving.stream("app_runs"), output)
    assert_same_rows(pairs.drop("pair_sum"), [("a", "b", 1)])
