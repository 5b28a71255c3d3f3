"""Restartable end-to-end job that writes the ranking, audience waves and rate report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.operators.audience import audience, distinct_offers
from coplay.operators.rates import (
    RATES,
    AdLogs,
    observed_rate,
    sum_event_counts,
    count_events_by_user,
)
from coplay.plans.ranking.job import write_ranking
from coplay.plans.targeting import waves
from coplay.rules import DEFAULT_RULES, WAVES, WIDEST_WAVE, Rules
from coplay.sources import files
from coplay.sources.catalog import register_external_table
from coplay.sources.inputs import AD_TABLES, Inputs
from coplay.sources.outputs import check_paths_disjoint, replace_table
from coplay.sources.workspace import materialize, create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)

# Records an output's lineage. It is written last, so it also serves as a completion marker.
LINEAGE_FILE = "_MADE_FROM"


def compare_rates(ads: AdLogs, offers: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each offer's CTR and CVR for all traffic and for ``members`` in a single log scan."""
    member_flags = members.select("aid", F.lit(True).alias("inside"))
    counts = (
        count_events_by_user(ads, offers)
        .join(member_flags, "aid", "left")
        .groupBy("pkg")
        .agg(
            F.struct(*sum_event_counts()).alias("all"),
            F.struct(*sum_event_counts(F.col("inside"))).alias("audience"),
        )
    )
    rates = [
        observed_rate(rate, F.col(scope)).alias(f"{rate}_{scope}")
        for scope in ("all", "audience")
        for rate in RATES
    ]
    return distinct_offers(offers).join(counts, "pkg", "left").select("pkg", *rates)


@dataclass
class _JobOutputs:
    """Manages a job's output directories, skipping those that are complete and up to date."""

    spark: SparkSession
    folder: str
    written: list[str] = field(default_factory=list)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def is_current(self, name: str, lineage: list[str]) -> bool:
        """Return whether the output's lineage file exists and matches ``lineage``."""
        lineage_path = f"{self.path(name)}/{LINEAGE_FILE}"
        if not files.exists(self.spark, lineage_path):
            return False
        return files.read_text(self.spark, lineage_path) == "\n".join(lineage)

    def ensure(
        self, name: str, lineage: list[str], write_fn: Callable[[str], object]
    ) -> str:
        """Call ``write_fn`` with the output's path unless it is up to date, and return the path."""
        path = self.path(name)
        if self.is_current(name, lineage):
            log.info("%s is up to date", path)
        else:
            write_fn(path)
            files.publish_text(self.spark, path, LINEAGE_FILE, "\n".join(lineage))
            self.written.append(name)
        return path


@dataclass(frozen=True)
class TargetingJobResult:
    """The ``report`` read back from storage and the names of the outputs written by this run."""

    report: DataFrame
    written: list[str]


def _ensure_waves(
    outputs: _JobOutputs,
    lineage: list[str],
    ranking: DataFrame,
    inputs: Inputs,
    prefix: str,
) -> None:
    """Write missing or stale waves from one scan of the installs, then register all wave tables."""
    wave_dirs = {wave: waves.wave_table_name(wave, prefix="") for wave in WAVES}
    if not all(
        outputs.is_current(wave_dir, lineage) for wave_dir in wave_dirs.values()
    ):
        with scratch_scope():
            seed_lists = waves.build_offer_seed_lists(
                ranking, inputs.offers, WIDEST_WAVE
            )
            members = materialize(audience(inputs.installs, seed_lists), "members")
            for wave, wave_dir in wave_dirs.items():
                write_fn = partial(
                    replace_table, waves.select_wave_members(members, wave)
                )
                outputs.ensure(wave_dir, lineage, write_fn)
    for wave, wave_dir in wave_dirs.items():
        register_external_table(
            inputs.spark,
            waves.wave_table_name(wave, prefix),
            outputs.path(wave_dir),
            "aid string",
        )


def run_targeting_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    prefix: str = waves.TABLE_PREFIX,
) -> TargetingJobResult:
    """Write ``ranking``, one ``audience_K`` per wave and ``report`` under ``output_dir``.

    All six inputs are validated before processing starts. An output is complete only once it has
    a lineage file, which lists the rules and input files used to build it. A rerun therefore
    skips completed outputs and rebuilds those that were interrupted or whose inputs have changed.
    """
    inputs = Inputs(spark, input_dir, dated=False)
    tables = ("app_runs", "device_installs", *AD_TABLES.values(), "offers")
    inputs.check(*tables)
    for table in tables:
        check_paths_disjoint(spark, inputs.locate(table), output_dir)

    def get_versions(*tables: str) -> list[str]:
        return [inputs.version(table) for table in tables]

    outputs = _JobOutputs(spark, output_dir)
    lineage = [repr(rules), *get_versions("app_runs")]
    ranking_writer = partial(write_ranking, inputs.runs, rules=rules)
    ranking_path = outputs.ensure("ranking", lineage, ranking_writer)
    ranking = spark.table(waves.register_ranking(spark, ranking_path, prefix))

    lineage += get_versions("device_installs", "offers")
    _ensure_waves(outputs, lineage, ranking, inputs, prefix)

    lineage += get_versions(*AD_TABLES.values())
    members = spark.table(waves.wave_table_name(WIDEST_WAVE, prefix))
    report = compare_rates(inputs.ads(), inputs.offers, members)
    report_path = outputs.ensure("report", lineage, partial(replace_table, report))
    return TargetingJobResult(
        spark.read.schema(report.schema).orc(report_path), outputs.written
    )


def targeting_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games, build audiences, and report each offer's overall and in-audience rates."""
    output_dir = create_scratch_folder(spark, "targeting")
    return run_targeting_job(
        spark, data_dir, output_dir, prefix=waves.SCRATCH_PREFIX
    ).report
