"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coplay.session import step_settings
from coplay.sources.files import OwnFolder

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only a single JVM may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new shared folder that lasts until the enclosing scope, or else the application, ends."""
    folder = OwnFolder(spark, get_shared_folder(spark), f"coplay-{label}")
    folder.remove_at_exit()
    if (made := _scope.get()) is not None:
        made.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove the scratch folders made inside the block at its end.

    The block gets a function ``keep``. It returns the DataFrame that it is given, after passing
    the folders which that DataFrame reads on to the enclosing scope.
    """
    made: list[OwnFolder] = []
    enclosing = _scope.get()

    def keep(rows: DataFrame) -> DataFrame:
        read = {part for path in rows.inputFiles() for part in path.split("/")}
        if enclosing is not None:
            enclosing.extend(folder for folder in made if folder.name in read)
        made[:] = [folder for folder in made if folder.name not in read]
        return rows

    token = _scope.set(made)
    try:
        yield keep
    finally:
        _scope.reset(token)
        for folder in made:
            folder.remove()


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job store its result, and remove its intermediate tables before it returns."""

    @wraps(job)
    def tidy_job(*arguments, **options) -> DataFrame:
        with scratch_scope() as keep:
            return keep(
                materialize(job(*arguments, **options), job.__name__.strip("_"))
            )

    return tidy_job


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once, store them in the shared folder, and return a scan of them.

    This cuts the lineage in a way that survives lost executors. It also gives the planner the
    true size of the rows, so a later join broadcasts them only if they really are small, and
    otherwise shuffles them in a form whose hot keys adaptive execution can split.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with step_settings(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, also returning aggregates that are taken during the write."""
    observation = Observation()
    named = (measure.alias(name) for name, measure in measures.items())
    stored = materialize(rows.observe(observation, *named), label)
    return stored, observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the number of rows."""
    stored, measures = materialize_with_metrics(rows, label, size=F.count("*"))
    return stored, measures["size"]
