"""Run NumPy and Arrow code in Spark tasks on size-limited batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import coplay
from coplay.llm.columns import unique_column_name
from coplay.sources import files
from coplay.sources.workspace import get_shared_folder

# Vectorised code uses tens of bytes of memory per byte of text, so batches are capped at this size.
BATCH_BYTES = 6 * 2**20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, pa.Array | np.ndarray | list]
BatchTransform = Callable[[pa.RecordBatch], Columns]


@cache
def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    The JVM retains off-heap buffers several times the size of its largest batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES * 3 // 4)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it was already submitted as an archive."""
    package_dir = Path(coplay.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = files.OwnFolder(spark, get_shared_folder(spark), "coplay-code")
    folder.remove_at_exit()
    path = files.qualify_path(spark, f"{folder.path}/{folder.name}.zip")
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def release_memory() -> None:
    """Release freed memory to the OS, since an idle Python worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in ``max_bytes`` or has a single row. Skip empty batches."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif batch.num_rows:
            yield batch


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition's batches. Its output columns must match ``schema``."""
    _configure_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(split_batches(batches, batch_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    transform: BatchTransform,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``transform`` to each batch independently."""
    return map_partitions(
        rows, lambda batches: map(transform, batches), schema, batch_bytes
    )


def with_batch_columns(
    rows: DataFrame,
    transform: BatchTransform,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add or replace the columns in ``schema`` with the output of ``transform``.

    ``transform`` must return one row per input row. Only the ``inputs`` columns are serialised to
    the Python worker, aliased to their keyword names.
    """
    _configure_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def compute(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays), batch_bytes
        ):
            yield pa.RecordBatch.from_pydict(
                transform(batch), arrow_schema
            ).to_struct_array()
        release_memory()

    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    temp_col = unique_column_name(rows, "_computed")
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    result = rows.withColumn(temp_col, compute.asNondeterministic()(input_struct))
    return result.withColumns(
        {name: F.col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)
