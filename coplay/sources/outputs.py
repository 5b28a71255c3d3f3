"""Writing output tables and reading them back."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from coplay.session import step_settings
from coplay.sources import files
from coplay.sources.schemas import InputError


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals in the query plan.

    Unlike a DataFrame created from a local list, it needs no Python workers.
    """
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    record_type = StructType.fromDDL(schema)
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(ArrayType(record_type)))
    )


def check_paths_disjoint(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Reject overlapping paths, as overwriting the output would delete or corrupt the input."""
    paths = (input_path, output_path)
    if files.contains(spark, *paths) or files.contains(spark, *reversed(paths)):
        raise InputError(f"the output {output_path} overlaps the input {input_path}")


def replace_table(
    rows: DataFrame, path: str, divided_by: Sequence[str] = (), file_format: str = "orc"
) -> DataFrame:
    """Overwrite the whole table at ``path``, partitioned by ``divided_by``, and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with step_settings(rows.sparkSession):
        writer.partitionBy(*divided_by).format(file_format).save(path)
    saved_df = rows.sparkSession.read.schema(rows.schema).format(file_format).load(path)
    return saved_df.select(*rows.columns)


def overwrite_day_partitions(
    rows: DataFrame, path: str, days: Iterable[date]
) -> DataFrame:
    """Overwrite an ORC table's ``dt`` partitions for the given load dates with ``rows``.

    Other partitions are left unchanged, and nothing is overwritten if computing the rows fails.
    Returns the whole table.
    """
    spark, metrics = rows.sparkSession, Observation()
    writer = rows.observe(
        metrics, F.collect_set(F.col("dt").cast("string")).alias("days")
    ).write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "dt"
    ).orc(path)
    # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
    empty_partitions = {
        f"dt={day}" for day in days if str(day) not in metrics.get["days"]
    }
    for partition in sorted(
        empty_partitions.intersection(files.list_names(spark, path))
    ):
        rows.drop("dt").limit(0).write.mode("overwrite").orc(f"{path}/{partition}")
    if not files.exists(spark, path):
        return rows.limit(0)
    return spark.read.schema(rows.schema).orc(path).select(*rows.columns)
