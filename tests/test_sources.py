"""Tests for input validation, scratch directories and keyed tables."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from coplay.session import STEP_SETTINGS, step_settings
from coplay.sources.inputs import Inputs, read_table
from coplay.sources.keyed_table import AggregateTable, KeyedTable
from coplay.sources.schemas import InputError, conform_to_schema
from coplay.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.compare import assert_same_rows
from tests.failures import stopping_at_commit
from tests.tables import make_df

SCHEMA = "name string, n bigint"


def test_schema_validation_reports_all_errors(spark):
    runs = make_df(spark, [], "AID string, pkgname int, uptime double, dt date")
    errors = "pkgname is int, not string; column uptime is double, not string; column gp is missing"
    with pytest.raises(InputError, match=errors):
        conform_to_schema(runs, "app_runs")


def test_rejects_missing_files_and_unsupported_formats(spark, tmp_path):
    with pytest.raises(InputError, match="not found"):
        Inputs(spark, str(tmp_path)).read("offers")
    with pytest.raises(InputError, match="no ORC or Parquet files"):
        read_table(spark, str(tmp_path), "offers")
    (tmp_path / "offers.csv").write_text("pkg\na\n")
    with pytest.raises(InputError, match="neither ORC nor Parquet"):
        read_table(spark, str(tmp_path), "offers")


def test_same_size_partition_overwrite_changes_version(spark, tmp_path):
    def write_and_get_version(aid):
        df = make_df(spark, [(aid, "app")], "aid string, pkg string").coalesce(1)
        df.write.mode("overwrite").parquet(
            str(tmp_path / "ad_shows" / "month=3" / "day=30")
        )
        return Inputs(spark, str(tmp_path), dated=False).version("ad_shows")

    assert write_and_get_version("one") != write_and_get_version("two")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    settings = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_shared_folder(SimpleNamespace(conf=settings, sparkContext=context))
        == "hdfs:///shared"
    )


def test_step_settings_respect_session_overrides_and_restore_conf_on_error(spark):
    session = spark.newSession()
    override_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(override_key, "false")
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), step_settings(session):
        step_conf = {key: session.conf.get(key) for key in STEP_SETTINGS}
        raise InterruptedError
    assert step_conf == STEP_SETTINGS | {override_key: "false"}
    assert session.conf.getAll == original_conf


def test_step_settings_persist_until_last_overlapping_step_exits(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(step_settings(session))
        second.enter_context(step_settings(session))
        first.close()
        assert {key: session.conf.get(key) for key in STEP_SETTINGS} == STEP_SETTINGS
    assert session.conf.getAll == original_conf


def first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_retained_table_persists_until_enclosing_scope_exits(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            dropped = first_input_file(materialize(spark.range(1), "dropped"))
            retained = first_input_file(
                retain(materialize(spark.range(1), "kept").filter("id = 0"))
            )
        assert retained.exists() and not dropped.exists()
    assert not retained.exists()


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer = first_input_file(materialize(spark.range(1), "outer"))
    with scratch_scope():
        inner = first_input_file(materialize(spark.range(1), "inner"))
        assert (
            inner.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and inner.exists()
        )
    assert outer.exists() and not inner.exists()


@pytest.mark.parametrize("compact_after", [2, 16])
def test_aggregate_table_updates_sums_incrementally(spark, output, compact_after):
    steps = [
        ([("a", 1), ("b", 2), (None, 3), ("a", 1)], {"a": 2, "b": 2, None: 3}),
        ([("a", -2), (None, 1)], {"b": 2, None: 4}),
        ([], {"b": 2, None: 4}),
        ([("a", 5), ("b", -2)], {"a": 5, None: 4}),
    ]
    options = {"aggregates": [F.sum("n").alias("n")], "gone": lambda _: F.col("n") == 0}
    options["compact_after"] = compact_after
    for step, (rows, expected) in enumerate(steps):
        table = AggregateTable(spark, output, SCHEMA, ["name"], **options)
        assert table.progress.get("step", -1) == step - 1
        table.add(make_df(spark, rows, SCHEMA), {"step": step})
        assert dict(table.read().collect()) == expected
    assert len(table.retired_folders()) == (2 if compact_after == 2 else 0)


def test_writer_deletes_only_its_own_obsolete_folders(spark, output):
    def run_merges(table, count):
        for i in range(count):
            table.merge(make_df(spark, [(str(i), i)], SCHEMA), {})

    run_merges(KeyedTable(spark, output, SCHEMA, ["name"], buckets=1), 1)
    table = KeyedTable(spark, output, SCHEMA, ["name"], compact_after=1)
    run_merges(table, 5)
    assert [int(Path(path).name[:10]) for path in table.retired_folders()] == [1, 5]
    assert dict(table.read().collect()) == {str(i): i for i in range(5)}


def test_small_merges_read_one_bucket_without_rewriting_base_files(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["name"], compact_after=3, buckets=4)
    table.merge(spark.range(9000).selectExpr("id AS name", "id AS n"), {})
    base_files = set(table.read().inputFiles())
    for value in (-1, -2, None, None):
        change = make_df(spark, [("7", value)], SCHEMA)
        table.merge(change, {}, delete_when=F.col("n").isNull())
        assert_same_rows(table.lookup(change), [("7", value)] if value else [])
    scanned_files = set(table.lookup(change).inputFiles())
    assert len(scanned_files & base_files) == 1 and len(scanned_files) <= 3
    assert base_files < set(table.read().inputFiles()) and table.read().count() == 8999


def test_interrupted_merge_is_not_visible_to_readers(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["name"])
    table.merge(make_df(spark, [("a", 1)], SCHEMA), {"step": 1})
    with stopping_at_commit(1):
        table.merge(make_df(spark, [("a", 2)], SCHEMA), {"step": 2})
    reopened = KeyedTable(spark, output, SCHEMA, ["name"])
    assert (dict(reopened.read().collect()), reopened.progress) == (
        {"a": 1},
        {"step": 1},
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, output):
    first, second = (KeyedTable(spark, output, SCHEMA, ["name"]) for _ in range(2))
    first.merge(make_df(spark, [("a", 1)], SCHEMA), {})
    with pytest.raises(FileExistsError):
        second.merge(make_df(spark, [("a", 2)], SCHEMA), {})
