"""Upserts and deletes on plain Parquet folders, for daily merges and streams."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coplay.session import step_settings
from coplay.sources import files

# Maps bucket ids (possibly a subset) to the names of their data folders, oldest first.
Layers = Mapping[int, Sequence[str]]


def _default_bucket_count(spark: SparkSession) -> int:
    """Use one bucket per core, or per 25 shuffle partitions if executors are not up yet."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, partitions // 25)


class KeyedTable:
    """A merge-on-read table with one row per key, updated atomically by one writer at a time.

    A merge writes only the changed rows, to a new folder, and then publishes a small commit file
    that lists the table's folders. Readers take the latest version of each key from the folders of
    the last commit, so they never see a partial merge. The commit also stores the writer's
    ``progress`` checkpoint: data and progress are committed together, so writers resume exactly.

    Folders are partitioned by a hash of the ``bucket_by`` keys (default: all keys), so a lookup
    reads only the relevant buckets. The bucket count scales with cluster size by default and is
    fixed by the first merge. A bucket with ``compact_after`` folders is compacted during the next
    merge. Obsolete folders written by this instance are deleted one compaction later, when readers
    no longer need them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._fields = StructType.fromDDL(schema).fields
        self._compact_after = compact_after
        self._written: list[files.OwnFolder] = []
        empty_buckets = [[]] * (buckets or _default_bucket_count(spark))
        self._commit: dict[str, Any] = {
            "version": 0,
            "buckets": empty_buckets,
            "progress": {},
        }
        if commits := files.list_names(spark, f"{path}/commits"):
            self._commit = json.loads(
                files.read_text(spark, f"{path}/commits/{commits[-1]}")
            )
        types = {field.name: field.dataType for field in self._fields}
        key_hash = F.xxhash64(
            *(F.col(name).cast(types[name]) for name in bucket_by or keys)
        )
        self._bucket = F.pmod(key_hash, F.lit(len(self._commit["buckets"])))

    @property
    def progress(self) -> Mapping[str, Any]:
        """The writer's checkpoint from the last committed merge."""
        return self._commit["progress"]

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return not self._commit["version"]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._current(self._scan(self._layers))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the key columns it contains.

        ``keys_df`` must be materialized and include the ``bucket_by`` keys. If Spark knows it is
        small enough to broadcast, unmatched rows in its buckets are scanned but not shuffled.
        """
        join_keys = [name for name in self.keys if name in keys_df.columns]
        lookup_df = keys_df.select(
            *(F.col(name).alias(f"_wanted_{name}") for name in join_keys)
        )
        conditions = [
            F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in join_keys
        ]
        return self._current(
            self.versions_near(keys_df).join(lookup_df, conditions, "left_semi")
        )

    def versions_near(self, keys_df: DataFrame) -> DataFrame:
        """Scan the buckets that ``keys_df`` hashes to, including superseded and deleted rows."""
        bucket_rows = keys_df.select(self._bucket).distinct().collect()
        layers = self._layers
        return self._scan({bucket: layers[bucket] for (bucket,) in bucket_rows})

    def merge(
        self,
        changes: DataFrame,
        progress: Mapping[str, Any],
        delete_when: Column | None = None,
    ) -> None:
        """Upsert ``changes`` (one row per key); a row matching ``delete_when`` deletes its key."""
        version = self._commit["version"] + 1
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        df = changes.select(
            *(F.col(field.name).cast(field.dataType) for field in self._fields),
            F.lit(version).alias("_version"),
            is_deleted.alias("_deleted"),
        )
        if to_compact := self._due_for_compaction():
            self._remove_own_retired()
            df = self._fold(df.unionByName(self._scan(to_compact)))
        manifest = [
            [name for name in names if name not in to_compact.get(bucket, ())]
            for bucket, names in self._layers.items()
        ]
        # A tombstone can be dropped only if no older version of its key can remain in the bucket.
        can_purge = self._bucket.isin(
            [bucket for bucket, names in enumerate(manifest) if not names]
        )
        df = df.filter(~(can_purge & self._is_gone(progress))).withColumn(
            "_bucket", self._bucket
        )
        if len(manifest) > 1:
            df = df.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket", *self.keys
            )

        folder = files.OwnFolder(self.spark, f"{self.path}/data", f"{version:010d}")
        with step_settings(df.sparkSession):
            df.write.mode("append").partitionBy("_bucket").parquet(folder.path)
        for partition_value in files.list_partition_values(
            self.spark, folder.path, "_bucket"
        ):
            manifest[int(partition_value)].append(folder.name)
        commit = {"version": version, "buckets": manifest, "progress": dict(progress)}
        name = f"{version:010d}.json"
        files.publish_text(self.spark, f"{self.path}/commits", name, json.dumps(commit))
        self._commit = commit
        if folder.name in self._folders_in_use():
            self._written.append(folder)
        else:
            folder.remove()

    def retired_folders(self) -> list[str]:
        """List folders that the table no longer references, for a retention job to delete."""
        names = (
            set(files.list_names(self.spark, f"{self.path}/data"))
            - self._folders_in_use()
        )
        return [f"{self.path}/data/{name}" for name in sorted(names)]

    @property
    def _layers(self) -> Layers:
        return dict(enumerate(self._commit["buckets"]))

    def _folders_in_use(self) -> set[str]:
        return set().union(*self._commit["buckets"])

    def _due_for_compaction(self) -> Layers:
        """Select folders to compact, skipping a bucket's oldest if larger than the rest combined."""

        @cache
        def avg_bucket_bytes(name: str) -> float:
            path = f"{self.path}/data/{name}"
            return files.size(self.spark, path) / len(
                files.list_partition_values(self.spark, path, "_bucket")
            )

        to_compact = {}
        for bucket, names in self._layers.items():
            if len(names) >= self._compact_after:
                base_size, *delta_sizes = map(avg_bucket_bytes, names)
                to_compact[bucket] = (
                    names[1:]
                    if len(delta_sizes) > 1 and base_size > sum(delta_sizes)
                    else names
                )
        return to_compact

    def _remove_own_retired(self) -> None:
        in_use = self._folders_in_use()
        for folder in list(self._written):
            if folder.name not in in_use:
                folder.remove()
                self._written.remove(folder)

    def _scan(self, layers: Layers) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _version int, _deleted boolean"
        )
        subdirs = (
            f"{name}/_bucket={bucket}"
            for bucket, names in layers.items()
            for name in names
        )
        return reader.parquet(*(f"{self.path}/data/{subdir}" for subdir in subdirs))

    def _current(self, versions: DataFrame) -> DataFrame:
        if any(len(names) > 1 for names in self._commit["buckets"]):
            versions = self._fold(versions)
        return versions.filter(~self._is_gone(self.progress)).drop(
            "_version", "_deleted"
        )

    def _fold(self, versions: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest version of each row."""
        value_cols = [name for name in versions.columns if name not in self.keys]
        latest_values = [F.max_by(name, "_version").alias(name) for name in value_cols]
        return (
            versions.groupBy(*self.keys).agg(*latest_values).select(*versions.columns)
        )

    def _is_gone(self, progress: Mapping[str, Any]) -> Column:
        return F.col("_deleted")


class AggregateTable(KeyedTable):
    """A keyed table of aggregates (sums, maxima, etc.), updated without reading existing rows.

    ``aggregates`` must produce every non-key column and be associative and commutative. ``gone``
    builds a delete condition from the progress; a key is treated as deleted while its aggregates
    match it. There are no key lookups, so rows are not shuffled into buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        aggregates: Sequence[Column],
        gone: Callable[[Mapping[str, Any]], Column] = lambda _: F.lit(False),
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, keys, compact_after, buckets=1)
        self._aggregates, self._gone = aggregates, gone

    def add(self, df: DataFrame, progress: Mapping[str, Any]) -> None:
        """Aggregate and merge ``df``, which has the table's columns and may have duplicate keys."""
        self.merge(df.groupBy(*self.keys).agg(*self._aggregates), progress)

    def _fold(self, versions: DataFrame) -> DataFrame:
        metadata_aggs = [F.max(name).alias(name) for name in ("_version", "_deleted")]
        return (
            versions.groupBy(*self.keys)
            .agg(*self._aggregates, *metadata_aggs)
            .select(*versions.columns)
        )

    def _is_gone(self, progress: Mapping[str, Any]) -> Column:
        return self._gone(progress).eqNullSafe(True)
