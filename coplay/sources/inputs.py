"""Readers for the ORC and Parquet input tables, with schema validation."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from coplay.concurrency import run_concurrently
from coplay.sources import files
from coplay.sources.schemas import InputError, conform_to_schema, schema_of

# The table that holds each kind of ad event.
AD_TABLES = {"show": "ad_shows", "click": "ad_clicks", "install": "ad_installs"}


def read_table(
    spark: SparkSession, path: str, table: str, dated: bool = True
) -> DataFrame:
    """Read the ORC or Parquet file or folder at ``path`` using the input schema of ``table``."""
    file_format = (
        files.detect_format(spark, path) if files.exists(spark, path) else None
    )
    if file_format is None:
        raise InputError(f"{table}: no ORC or Parquet files at {path}")
    return conform_to_schema(spark.read.format(file_format).load(path), table, dated)


@dataclass
class Inputs:
    """The input tables in one folder, each stored as ``NAME.parquet``, ``NAME.orc`` or ``NAME``.

    A table's files are listed on first access, so a job needs only the tables it uses. Jobs
    that ignore time pass ``dated=False`` to also accept tables without ``ts`` and ``dt``.
    ``files_per_batch`` limits how many new files a stream reads per micro-batch.
    """

    spark: SparkSession
    folder: str
    dated: bool = True
    files_per_batch: int | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def locate(self, table: str) -> str:
        """Return the path of a table."""
        for suffix in (".parquet", ".orc", ""):
            path = f"{self.folder}/{table}{suffix}"
            if files.exists(self.spark, path):
                return path
        raise InputError(f"{table}: not found in {self.folder}")

    def read(self, table: str) -> DataFrame:
        """Read a table and validate its schema, reusing the DataFrame on later calls."""
        if table not in self._opened:
            self._opened[table] = read_table(
                self.spark, self.locate(table), table, self.dated
            )
        return self._opened[table]

    def check(self, *tables: str) -> None:
        """Eagerly validate several tables in parallel, so a job fails fast on invalid input."""
        run_concurrently(self.spark, *(partial(self.read, table) for table in tables))

    def version(self, table: str) -> str:
        """Fingerprint a table to detect added, removed, resized or replaced files."""
        file_listing = "\n".join(sorted(self.read(table).inputFiles()))
        digest = sha256(file_listing.encode()).hexdigest()
        return f"{files.fingerprint(self.spark, self.locate(table))}, named {digest}"

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream, validating its existing files as :meth:`read` does.

        An empty folder defaults to Parquet with the declared schema.
        """
        path = self.locate(table)
        file_format = files.detect_format(self.spark, path)
        schema = (
            self.spark.read.load(path, file_format).schema
            if file_format
            else schema_of(table)
        )
        reader = self.spark.readStream.schema(schema).format(file_format or "parquet")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not files.is_folder(self.spark, path):
            # File streams accept only folders and globs, so convert a single file's path to a glob.
            folder, _, name = path.rpartition("/")
            path = f"{folder}/{{{name}}}"
        return conform_to_schema(reader.load(path), table)

    def ads(self, *kinds: str) -> dict[str, DataFrame]:
        """Read the ad logs of the given kinds ("show", "click", "install"), or all by default."""
        tables = {kind: AD_TABLES[kind] for kind in kinds or AD_TABLES}
        self.check(*tables.values())
        return {kind: self.read(table) for kind, table in tables.items()}

    def ad_streams(self, *kinds: str) -> dict[str, DataFrame]:
        """Read the same logs as :meth:`ads`, as streaming DataFrames."""
        return {kind: self.stream(AD_TABLES[kind]) for kind in kinds or AD_TABLES}

    @property
    def runs(self) -> DataFrame:
        """App run events recorded on devices."""
        return self.read("app_runs")

    @property
    def installs(self) -> DataFrame:
        """Install history from all sources, used to build audiences."""
        return self.read("device_installs")

    @property
    def offers(self) -> DataFrame:
        """Listings of advertised apps, including duplicates and nulls."""
        return self.read("offers")
