"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from coplay.cli import main
from coplay.jobs import BATCH_JOBS, STREAM_JOBS
from coplay.plans import ranking, targeting
from coplay.plans.ranking.job import run_ranking_job
from coplay.queries import QUERIES
from coplay.session import SQL_DEFAULTS
from coplay.sources.catalog import register_inputs
from coplay.sources.inputs import Inputs
from tests.compare import assert_matches_sql, sql_rows
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(autouse=True)
def command_line_settings(configure):
    """After each test, restore the config that CLI commands set on the shared session."""
    for key, value in SQL_DEFAULTS.items():
        configure(key, value)


@pytest.mark.parametrize(
    "arguments", ["", "rank", "rank in", "rank in out --max-runs 1"]
)
def test_invalid_arguments_print_usage_and_write_nothing(
    arguments, capsys, tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
    assert "usage: coplay" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_strict_mode_reports_malformed_input(spark, awkward, output, capsys):
    assert main(["rank", f"{awkward}/app_runs.parquet", output, "--strict"]) == 1
    assert "malformed uptime" in capsys.readouterr().err
    assert not Path(output).exists()


def test_rank_waves_and_rates_chain_through_catalog_tables(
    spark, small, output, capsys
):
    assert main(["rank", f"{small}/app_runs.parquet", f"{output}/ranking"]) == 0
    [(pair_count,)] = sql_rows(small, "SELECT count(*) FROM run_pairs")
    assert f"contributing row pairs: {pair_count}\n" in capsys.readouterr().out

    def prepare_table_args(*tables):
        catalog_names = register_inputs(
            Inputs(spark, small, dated=False), tables, "daily_"
        )
        return [
            f"--{table.replace('_', '-')}={name}"
            for table, name in catalog_names.items()
        ]

    table_args = prepare_table_args("device_installs", "offers")
    assert (
        main(["waves", f"{output}/ranking", output, "--prefix=daily_", *table_args])
        == 0
    )
    table_args = prepare_table_args("ad_shows", "ad_clicks", "offers")
    assert (
        main(
            [
                "rates",
                "ctr",
                f"{output}/ctr",
                "--audience=daily_audience_200",
                *table_args,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.orc(f"{output}/ctr"), targeting.audience_ctr_report, small
    )


def test_ranks_catalog_table_and_reuses_saved_ranking(spark, small, output):
    [table] = register_inputs(Inputs(spark, small), ["app_runs"], "nightly_").values()
    assert main(["rank", table, f"{output}/ranking", "--table"]) == 0
    assert (
        main(["export-lists", small, f"{output}/lists", f"--ranking={output}/ranking"])
        == 0
    )
    exported = spark.read.parquet(f"{output}/lists").drop("offer_key")
    assert_matches_sql(exported, targeting.offer_audience_export, small)


def test_query_command_writes_results(spark, small, output):
    assert main(["query", "game_popularity", small, output, "--format=parquet"]) == 0
    assert_matches_sql(spark.read.parquet(output), ranking.game_popularity, small)


@pytest.fixture(scope="module")
def ranked(spark, awkward, tmp_path_factory):
    """Return the paths of a saved ranking and a copy of its inputs with ``app_runs`` empty."""
    folder = tmp_path_factory.mktemp("ranked")
    run_ranking_job(spark, f"{awkward}/app_runs.parquet", f"{folder}/ranking")
    return f"{folder}/ranking", write_tables(
        folder / "inputs", **make_edge_case_tables() | {"app_runs": []}
    )


@pytest.mark.parametrize(
    "name",
    ["wave_rate_lift", "neighbor_seed_rates", "game_clusters", "offer_coverage_audit"],
)
def test_reports_accept_saved_ranking(spark, awkward, ranked, output, name):
    ranking_path, inputs_without_runs = ranked
    inputs = awkward if name == "offer_coverage_audit" else inputs_without_runs
    assert main(["query", name, inputs, output, f"--ranking={ranking_path}"]) == 0
    assert_matches_sql(spark.read.orc(output), QUERIES[name], awkward)
    assert (
        main(["query", "game_popularity", inputs, output, f"--ranking={ranking_path}"])
        == 1
    )


@pytest.mark.parametrize(
    "job", ["target", *(job.__name__ for job in BATCH_JOBS + STREAM_JOBS)]
)
def test_every_job_can_rerun_with_same_output_path(spark, small, output, job):
    for _ in range(2):
        assert main([job.replace("_", "-"), small, output]) == 0
    assert list(Path(output).rglob("part-*"))
