"""Nested audience tables (waves) and their seed games."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.functions.measures import assign_wave
from coplay.operators.audience import audience, filter_listed_installs, select_lists
from coplay.operators.cousage import RANKING_SCHEMA, CoUsage
from coplay.plans.lists import load_seed_lists
from coplay.rules import WAVES
from coplay.sources.catalog import register_external_table, save_external_table
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import replace_table
from coplay.sources.workspace import materialize, create_scratch_folder

# Prepended to every table name. A prefix such as "ads." places the tables in a database.
TABLE_PREFIX = "coplay_"

# Prefix for tables in scratch folders, whose names must never collide with permanent tables.
SCRATCH_PREFIX = "coplay_scratch_"


def wave_table_name(wave: int, prefix: str = TABLE_PREFIX) -> str:
    """Return the name of the table that holds a wave's device ids."""
    return f"{prefix}audience_{wave}"


def register_ranking(
    spark: SparkSession, ranking_path: str, prefix: str = TABLE_PREFIX
) -> str:
    """Register a saved ranking as the SQL view ``affinity_rank(pkg1, pkg2, rn)``.

    The external table ``ranking`` points at the existing files, and ``affinity_rank`` renames its
    columns. Returns the view's full name.
    """
    table = f"{prefix}ranking"
    view = f"{prefix}affinity_rank"
    register_external_table(spark, table, ranking_path, RANKING_SCHEMA)
    columns = "pkg1name AS pkg1, pkg2name AS pkg2, rn"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {table}")
    return view


def build_offer_seed_lists(
    ranking_df: DataFrame, offers: DataFrame, depth: int
) -> DataFrame:
    """Select each offer's top ``depth`` ranks from a table of ``pkg1``, ``pkg2`` and ``rn``."""
    neighbor_lists = ranking_df.withColumnsRenamed({"pkg1": "pkg", "pkg2": "neighbor"})
    return select_lists(neighbor_lists, offers, depth)


def select_wave_members(members: DataFrame, wave: int) -> DataFrame:
    """Return the ``aid`` of each audience member in the given wave."""
    return members.filter(F.col("best_rn") <= wave).select("aid")


def write_wave(
    members: DataFrame, wave: int, output_dir: str, prefix: str
) -> DataFrame:
    """Overwrite a wave's catalog table with its subset of ``members`` and return the table."""
    path = f"{output_dir}/{wave_table_name(wave, '')}"
    return save_external_table(
        select_wave_members(members, wave), wave_table_name(wave, prefix), path
    )


def build_waves(
    ranking_path: str,
    installs: DataFrame,
    offers: DataFrame,
    output_dir: str,
    waves: Sequence[int] = WAVES,
    prefix: str = TABLE_PREFIX,
) -> DataFrame:
    """Write one catalog table per wave from a saved ranking, scanning the installs once.

    Returns:
        ``wave`` and ``aid``, read back from the tables.
    """
    spark = installs.sparkSession
    ranking_df = spark.table(register_ranking(spark, ranking_path, prefix))
    seed_lists = build_offer_seed_lists(ranking_df, offers, max(waves))
    members = materialize(audience(installs, seed_lists), "members")

    def write(wave: int) -> DataFrame:
        wave_df = write_wave(members, wave, output_dir, prefix)
        return wave_df.select(F.lit(wave).alias("wave"), "aid")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(write, wave) for wave in waves)),
    )


def describe_lists(seed_lists: DataFrame, installs: DataFrame) -> DataFrame:
    """Add each seed game's ``wave`` and its count of distinct, non-null ``installers``."""
    installer_counts = (
        filter_listed_installs(installs, seed_lists)
        .groupBy("neighbor")
        .agg(F.count_distinct("aid").alias("installers"))
    )
    return seed_lists.join(installer_counts, "neighbor", "left").select(
        "pkg",
        "rn",
        "neighbor",
        "value",
        assign_wave(F.col("rn")).alias("wave"),
        F.zeroifnull("installers").alias("installers"),
    )


def audience_wave_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four nested audiences of users who installed a top-ranked game for any offer."""
    inputs = Inputs(spark, data_dir, dated=False)
    output_dir = create_scratch_folder(spark, "waves")
    ranking_path = f"{output_dir}/ranking"
    replace_table(CoUsage.of(inputs.runs).ranking(), ranking_path)
    tables = (inputs.installs, inputs.offers)
    return build_waves(ranking_path, *tables, output_dir, prefix=SCRATCH_PREFIX)


def offer_neighbors(
    spark: SparkSession, data_dir: str, ranking: str | None = None
) -> DataFrame:
    """List the seed games for each offer's audience and the number of users each one reaches."""
    inputs = Inputs(spark, data_dir, dated=False)
    return describe_lists(load_seed_lists(inputs, ranking), inputs.installs)
