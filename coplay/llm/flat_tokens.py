"""Read and write flat token files: raw token ids with an end-of-document id after each document.

There is no index, so finding document boundaries requires a full scan. Files are split into blocks
that are scanned independently, and a prefix scan gives the start of each block's first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.llm.batches import Columns, map_partitions
from coplay.llm.token_ids import TokenStream, create_file, prepare_output_dir, open_file
from coplay.operators.ordering import with_running_aggregates
from coplay.sources import files
from coplay.sources.schemas import InputError
from coplay.sources.workspace import materialize, materialize_with_metrics

_BLOCKS_PER_TASK = 16

# ``stops`` holds the exclusive end offset of each document ending in a block, in tokens from the
# start of the file. ``unterminated`` is the stop, if any, where the file ends without a separator.
_BLOCK_SCHEMA = "file string, block bigint, stops array<bigint>, unterminated bigint"


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_bytes: int = 2,
    block_tokens: int = 2**22,
) -> DataFrame:
    """Locate each document in the flat token files at ``path`` and count its tokens.

    Consecutive separators delimit an empty document. Ids after a file's last separator form a
    document that is not ``terminated``. Empty files have no documents. A document may span any
    number of blocks, but never two files. Per-task memory is bounded by ``block_tokens``.

    Returns:
        One row per document: ``file``, ``ordinal`` (0-based within the file), ``start`` (token
        offset in the file), ``n_tokens`` (excluding the separator) and ``terminated``.

    Raises:
        InputError: if a file's size is not a multiple of ``id_bytes``.
    """
    stream = TokenStream(end_id, id_bytes)
    listing = spark.read.format("binaryFile").load(path).filter("length > 0")
    block_offsets = F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(block_tokens * id_bytes)
    )
    blocks, metrics = materialize_with_metrics(
        listing.select(
            F.col("path").alias("file"),
            "length",
            F.explode(block_offsets).alias("offset"),
        ),
        "blocks",
        count=F.count("*"),
        torn=F.min(F.when(F.col("length") % id_bytes != 0, F.col("file"))),
    )
    if metrics["torn"]:
        raise InputError(f"{metrics['torn']} does not consist of {id_bytes}-byte ids")
    num_partitions = max(
        metrics["count"] // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    scan = partial(_scan_blocks, stream=stream, block_tokens=block_tokens)
    scanned = materialize(
        map_partitions(blocks.repartition(num_partitions), scan, _BLOCK_SCHEMA),
        "separators",
    )

    prefix_scan = with_running_aggregates(
        scanned.filter("size(stops) > 0"),
        ["file"],
        ["block"],
        sums={"earlier": F.size("stops")},
        maxima={"begun": F.element_at("stops", -1)},
        include_current=False,
    )
    doc_starts = F.slice(
        F.array_prepend("stops", F.zeroifnull("begun")), 1, F.size("stops")
    )
    extents = F.arrays_zip(doc_starts.alias("start"), F.col("stops").alias("stop"))
    start = F.col("extent.start")
    stop = F.col("extent.stop")
    terminated = ~stop.eqNullSafe(F.col("unterminated"))
    exploded_extents = F.posexplode(extents).alias("place", "extent")
    return prefix_scan.select(
        "file", "earlier", "unterminated", exploded_extents
    ).select(
        "file",
        (F.col("earlier") + F.col("place")).alias("ordinal"),
        start,
        (stop - start - terminated.cast("int")).alias("n_tokens"),
        terminated.alias("terminated"),
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], stream: TokenStream, block_tokens: int
) -> Iterator[Columns]:
    id_bytes = stream.id_bytes
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(block["file"]) as file:
            ids = np.frombuffer(
                file.read_at(block_tokens * id_bytes, block["offset"]), f"<u{id_bytes}"
            )
        block_start = block["offset"] // id_bytes
        total_tokens = block["length"] // id_bytes
        is_doc_end = ids == stream.end_id
        is_unterminated = block_start + len(ids) == total_tokens and not is_doc_end[-1]
        is_doc_end[-1] |= is_unterminated
        yield {
            "file": [block["file"]],
            "block": [block_start],
            "stops": [block_start + 1 + np.flatnonzero(is_doc_end)],
            "unterminated": [total_tokens if is_unterminated else None],
        }


def write_flat_tokens(docs: DataFrame, folder: str, stream: TokenStream) -> DataFrame:
    """Write each row's token ids to flat files in a new or empty folder, one file per partition.

    Tasks write to hidden files, and only those from task attempts that Spark accepted are
    published, so executor loss cannot duplicate documents. Documents must not contain ``end_id``.

    Returns:
        Each row's ``doc_id``, with the ``file`` and ``ordinal`` that :func:`count_tokens` reports.
    """
    spark = docs.sparkSession
    folder = prepare_output_dir(spark, folder)
    content_df = docs.select("doc_id", stream.content())
    schema = f"doc_id {content_df.schema[0].dataType.simpleString()}, name string, ordinal bigint"
    manifest = map_partitions(
        content_df, partial(_write_file, folder=folder, stream=stream), schema
    )
    manifest = materialize(manifest, "flat-documents")
    for (name,) in manifest.select("name").distinct().collect():
        files.publish(spark, f"{folder}/_{name}", f"{folder}/{name}")
    return manifest.select(
        "doc_id", F.concat(F.lit(f"{folder}/"), "name").alias("file"), "ordinal"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, stream: TokenStream
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06}-{uuid4().hex}.bin"
    docs_written = 0
    with create_file(f"{folder}/_{name}") as file:
        for batch in chain([first_batch], batches):
            ids, _ = stream.pack(batch["content"])
            if np.count_nonzero(ids == stream.end_id) != len(batch):
                raise ValueError(f"a document holds the end id {stream.end_id}")
            file.write(ids)
            ordinals = docs_written + np.arange(len(batch))
            yield {
                "doc_id": batch.column(0),
                "name": [name] * len(batch),
                "ordinal": ordinals,
            }
            docs_written += len(batch)
