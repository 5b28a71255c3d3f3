"""Main ranking job: read raw app runs, rank each game's related games and write the result."""

from __future__ import annotations

import logging
import posixpath
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.functions.uptime import is_malformed
from coplay.operators.activity import filter_game_runs
from coplay.operators.cousage import CoUsage
from coplay.operators.pairs import count_run_pairs
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.catalog import read_catalog_table
from coplay.sources.inputs import Inputs, read_table
from coplay.sources.outputs import check_paths_disjoint, replace_table
from coplay.sources.schemas import InputError
from coplay.sources.workspace import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankingJobResult:
    """Output and metrics of the ranking job.

    Attributes:
        ranking: The rows read back from the output folder.
        row_pairs: Number of run pairs that contributed to the ranking.
        malformed_uptimes: Number of game runs whose uptime is not a valid 64-bit integer.
    """

    ranking: DataFrame
    row_pairs: int
    malformed_uptimes: int


def write_ranking(
    runs: DataFrame,
    output_path: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    cache: bool = False,
) -> RankingJobResult:
    """Rank the games in ``runs`` and overwrite ``output_path`` with the result as ORC.

    A malformed uptime is treated as null: the run counts towards user activity and game
    popularity, but generates no pairs.

    Args:
        strict: Fail on malformed uptimes instead, before the output is modified.
        cache: Persist the game runs on the executors during the job. This only helps if the source
            is slow, because each pass reads few columns.

    Raises:
        InputError: if ``strict`` is set and any game run has a malformed uptime.
    """
    game_runs = filter_game_runs(runs, rules)
    with scratch_scope(), ExitStack() as cleanup:
        if cache:
            cleanup.callback(game_runs.persist().unpersist)
        usage = CoUsage.of(game_runs, rules, flag=is_malformed(F.col("uptime")))
        malformed_count = usage.games.flagged
        if malformed_count and strict:
            raise InputError(
                f"app_runs: {malformed_count} game runs have a malformed uptime"
            )
        if malformed_count:
            log.warning(
                "%d game runs have a malformed uptime and form no pairs",
                malformed_count,
            )
        ranking, row_pairs = run_concurrently(
            runs.sparkSession,
            lambda: replace_table(usage.ranking(), output_path),
            lambda: count_run_pairs(usage.histories),
        )
    log.info("%d row pairs contributed to the ranking in %s", row_pairs, output_path)
    return RankingJobResult(ranking, row_pairs, malformed_count)


def run_ranking_job(
    spark: SparkSession, input_path: str, output_path: str, **options: Any
) -> RankingJobResult:
    """Validate the ORC or Parquet runs at ``input_path`` and pass them to :func:`write_ranking`."""
    check_paths_disjoint(spark, input_path, output_path)
    runs = read_table(spark, input_path, "app_runs", dated=False)
    return write_ranking(runs, output_path, **options)


def run_ranking_job_from_table(
    spark: SparkSession, name: str, output_path: str, **options: Any
) -> RankingJobResult:
    """Like :func:`run_ranking_job`, but read the runs from a catalog table."""
    runs = read_catalog_table(spark, name, "app_runs")
    if table_files := runs.inputFiles():
        check_paths_disjoint(
            spark, posixpath.dirname(posixpath.commonprefix(table_files)), output_path
        )
    return write_ranking(runs, output_path, **options)


def neighbor_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank related games by time-weighted co-usage, write the result to ORC and read it back."""
    output_path = f"{create_scratch_folder(spark, 'ranking')}/ranking"
    return run_ranking_job(
        spark, Inputs(spark, data_dir).locate("app_runs"), output_path
    ).ranking
