"""Tables and views in the session's catalog, such as the Hive metastore."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from coplay.sources import files
from coplay.sources.inputs import Inputs
from coplay.sources.schemas import conform_to_schema


def register_inputs(
    inputs: Inputs, tables: Iterable[str], prefix: str
) -> dict[str, str]:
    """Register input tables as temporary views and return the view name for each table."""
    view_names = {table: prefix + table for table in tables}
    for table, view_name in view_names.items():
        inputs.read(table).createOrReplaceTempView(view_name)
    return view_names


def read_catalog_table(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Read the table or view ``name`` using the input schema of ``table``, without time columns."""
    return conform_to_schema(spark.table(name), table, dated=False)


def save_external_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite the external ORC table ``name`` at ``path`` and read it back from the catalog."""
    spark = df.sparkSession
    df.write.saveAsTable(name, "orc", "overwrite", path=files.qualify_path(spark, path))
    return spark.table(name)


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: str
) -> None:
    """Point the external table ``name`` at an existing ORC folder. No data is copied."""
    location = (
        "'"
        + files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING orc LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    spark.catalog.refreshTable(name)
