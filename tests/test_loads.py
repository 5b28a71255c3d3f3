"""Tests that daily loads are idempotent and can resume after an interruption."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coplay.plans import loads
from coplay.plans.loads.ad_events import load_event_window, merge_daily_counts
from coplay.plans.loads.audience_changes import (
    apply_changes,
    open_audience_table,
    update_audience,
)
from coplay.plans.loads.installs import merge_installs
from coplay.plans.loads.runs import load_runs
from coplay.sources.inputs import Inputs
from coplay.sources.schemas import InputError, schema_of
from coplay.sources.workspace import materialize
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.failures import stopping_at_commit
from tests.plans import recorded_plans
from tests.tables import LAST_DAY, make_df, game

YESTERDAY = LAST_DAY - timedelta(1)


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward)


def test_reload_overwrites_date_partition_in_both_tables(spark, output):
    def load(*rows):
        loaded_df = load_runs(make_df(spark, rows, schema_of("app_runs")), output)
        return loaded_df.select("pkgname", "status")

    initial_df = load(game("u", "old", 1, dt=YESTERDAY), game("u", "new", "n/a"))
    assert_same_rows(initial_df, [("old", "ok"), ("new", "bad_uptime")])
    assert spark.read.orc(f"{output}/quarantine").first().raw_uptime == "n/a"
    assert_same_rows(load(game("u", "new", 2)), [("old", "ok"), ("new", "ok")])
    assert_same_rows(load(game(None, "new", 2)), [("old", "ok"), ("new", "no_aid")])
    assert list(Path(output, "app_runs", f"dt={YESTERDAY}").glob("*.orc"))


def test_failed_reload_preserves_existing_partition(spark, output):
    runs = make_df(
        spark, [game("u", "a", 1), game("u", "b", "n/a")], schema_of("app_runs")
    )
    load_runs(runs, output)
    failing_expr = F.when(F.col("aid") == "u", F.raise_error("unreadable")).otherwise(
        F.col("aid")
    )
    with pytest.raises(Exception, match="unreadable"):
        load_runs(materialize(runs, "runs").withColumn("aid", failing_expr), output)
    for table, name in {"app_runs": "a", "quarantine": "b"}.items():
        assert [
            row.pkgname for row in spark.read.orc(f"{output}/{table}").collect()
        ] == [name]


def test_load_runs_rejects_missing_partition_column(inputs, output):
    with pytest.raises(InputError, match="dt is missing"):
        load_runs(inputs.runs.drop("dt"), output)


def test_install_merge_is_resumable_and_idempotent(spark, inputs, output):
    with stopping_at_commit(2):
        merge_installs(inputs.installs, output, days_per_merge=12)
    for _ in range(2):
        history = merge_installs(inputs.installs, output)
        assert_matches_sql(history, loads.install_window_merge, inputs.folder)
    invalid_rows_sql = """
        SELECT * FROM device_installs
        WHERE aid IS NULL OR pkg IS NULL OR ts IS NULL OR CAST(ts AS DATE) > dt
    """
    quarantine = spark.read.orc(f"{output}/quarantine").filter("reason IS NOT NULL")
    assert_same_rows(
        quarantine.select(*inputs.installs.columns),
        sql_rows(inputs.folder, invalid_rows_sql),
    )


def test_install_merge_expires_old_rows_and_keeps_latest_timestamp(spark, output):
    def make_ts(day):
        return datetime(2025, 3, day)

    def merge(load_day, *installs):
        rows = [
            ("u", pkg, make_ts(event_day), make_ts(load_day).date())
            for pkg, event_day in installs
        ]
        history = merge_installs(
            make_df(spark, rows, schema_of("device_installs")), output, 5
        )
        return {
            row.pkg: (row.last_ts.day, row.loaded_on.day) for row in history.collect()
        }

    assert merge(3, ("a", 1), ("b", 3)) == {"a": (1, 3), "b": (3, 3)}
    assert merge(5, ("b", 2), ("a", 1)) == {"a": (1, 3), "b": (3, 3)}
    assert merge(6, (None, 6)) == {"b": (3, 3)}
    assert merge(9, ("b", 8), ("a", 2)) == {"b": (8, 9)}


def test_incremental_install_merge_does_not_scan_history(inputs, output):
    merge_installs(inputs.installs.filter(F.col("dt") < LAST_DAY), output)
    with recorded_plans(inputs.spark) as plans:
        history = merge_installs(inputs.installs, output)
    assert plans and not any(
        re.search(r"Join|ReadSchema: .*last_ts", plan) for plan in plans
    )
    assert_matches_sql(history, loads.install_window_merge, inputs.folder)


def test_processed_ad_event_dates_are_skipped_by_predicate_pushdown(
    inputs, output, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    ads = inputs.ads()
    merge_daily_counts(
        {k: df.filter(F.col("dt") < LAST_DAY) for k, df in ads.items()}, output
    )
    with recorded_plans(inputs.spark) as plans:
        merge_daily_counts(ads, output)
    scans = re.findall(r"FileScan .*ad_shows\.parquet.*", "\n".join(plans))
    assert scans and all(f"GreaterThan(dt,{YESTERDAY})" in scan for scan in scans)


def test_event_window_advances_and_row_counts_reconcile(spark, inputs, output):
    ads = inputs.ads()
    previous_ads = {kind: df.filter(F.col("dt") < LAST_DAY) for kind, df in ads.items()}
    load_event_window(previous_ads, output)
    events = load_event_window(ads, output)
    assert_matches_sql(events, loads.ad_event_window_load, inputs.folder)
    loaded_counts = dict(events.groupBy("kind").sum("copies").collect())
    excluded_counts = dict(
        spark.read.orc(f"{output}/set_aside").groupBy("kind").count().collect()
    )
    for kind, df in ads.items():
        assert loaded_counts[kind] + excluded_counts[kind] == df.count()
    assert len(list(Path(output, "ad_shows").glob("event_date=*"))) == 3


def test_daily_counts_recover_from_failures_before_and_after_commit(inputs, output):
    for after_commit in (False, True):
        with stopping_at_commit(1, after_commit):
            merge_daily_counts(inputs.ads(), output)
    for _ in range(2):
        counts = merge_daily_counts(inputs.ads(), output)
        assert_matches_sql(counts, loads.ad_daily_counts_merge, inputs.folder)


def test_daily_changes_update_audience_idempotently(spark, inputs, output):
    previous_inputs = [
        df.filter(F.col("dt") < LAST_DAY) for df in (inputs.runs, inputs.installs)
    ]
    update_audience(*previous_inputs, inputs.offers, output)
    for _ in range(2):
        changes = update_audience(inputs.runs, inputs.installs, inputs.offers, output)
        assert_matches_sql(changes, loads.audience_daily_changes, inputs.folder)

    table = open_audience_table(spark, output)
    min_wave_sql = "SELECT aid, min(wave) FROM waves WHERE aid NOT NULL GROUP BY 1"
    expected_members = sql_rows(inputs.folder, min_wave_sql)
    assert_same_rows(table.read(), expected_members)
    apply_changes(table, changes, LAST_DAY)
    assert_same_rows(table.read(), expected_members)
    with pytest.raises(InputError, match="audience is as of"):
        update_audience(*previous_inputs, inputs.offers, output)
