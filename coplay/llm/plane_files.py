"""Read and write compressed token files, which store blocks of ids as byte or bit planes.

The high bits of token ids repeat far more than the low bits, so each plane is compressed
separately. A directory in this format contains:

``shard-*.planes``
    Chunks of ``block_tokens`` ids; the last may be shorter. Each chunk starts with a header of
    little-endian 32-bit integers: the token count and the compressed size of each plane. One
    Zstandard frame per plane follows, from the least to the most significant byte or bit.
``index/``
    A Parquet table with one row per chunk: its file, its byte offset and the documents that start
    in it. It references only files from task attempts that Spark committed.
``manifest.json``
    The layout metadata. It is written last, so its presence marks the output as complete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from coplay.llm.batches import Columns, map_partitions
from coplay.llm.token_ids import TokenStream, create_file, prepare_output_dir, open_file
from coplay.operators.ordering import with_running_aggregates
from coplay.session import step_settings
from coplay.sources import files
from coplay.sources.schemas import InputError

FORMAT = "token-planes-1"

# Target number of token ids per read task, assigned in runs of consecutive chunks.
_IDS_PER_TASK = 2**25
_CHUNKS_PER_RUN = 32

# ``skip`` is the number of leading ids in a chunk that continue a document from an earlier chunk.
_INDEX_SCHEMA = """shard int, chunk bigint, file string, offset bigint, n_tokens int, skip int,
    doc_ids array<{}>, lengths array<bigint>"""


@dataclass(frozen=True)
class PlaneLayout:
    """Compression settings: tokens per block, plane type ("bytes" or "bits") and zstd level."""

    block_tokens: int = 2**16
    planes: str = "bytes"
    level: int = 3

    def __post_init__(self) -> None:
        if self.planes not in ("bytes", "bits") or self.block_tokens < 1:
            raise ValueError(
                'planes are "bytes" or "bits", and a block holds at least one id'
            )

    def compress(self, ids: np.ndarray) -> bytes:
        """Compress a block of token ids into a chunk."""
        raw_bytes = ids.view(np.uint8).reshape(len(ids), -1)
        if self.planes == "bits":
            planes = np.packbits(
                np.unpackbits(raw_bytes, axis=1, bitorder="little").T, axis=1
            )
        else:
            planes = raw_bytes.T
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        frames = [compressor.compress(plane.tobytes()) for plane in planes]
        return b"".join(
            [np.array([len(ids), *map(len, frames)], "<u4").tobytes(), *frames]
        )

    def read_chunk(
        self, file: pa.NativeFile, offset: int, id_bytes: int
    ) -> tuple[np.ndarray, int]:
        """Read the chunk at a byte offset and return its token ids and the next chunk's offset."""
        n_planes = id_bytes * (8 if self.planes == "bits" else 1)
        file.seek(offset)
        n_tokens, *frame_sizes = np.frombuffer(
            file.read(4 + 4 * n_planes), "<u4"
        ).tolist()
        data = b"".join(zstandard.decompress(file.read(size)) for size in frame_sizes)
        planes = np.frombuffer(data, np.uint8).reshape(n_planes, -1)
        if self.planes == "bits":
            bits = np.unpackbits(planes, axis=1, count=n_tokens)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view(f"<u{id_bytes}").ravel(), file.tell()


def write_token_planes(
    docs: DataFrame,
    folder: str,
    stream: TokenStream,
    layout: PlaneLayout = PlaneLayout(),
) -> None:
    """Write each row's token ids to a new or empty directory, sorted by ascending ``doc_id``.

    Null keys sort first. Rows with a duplicate ``doc_id`` are all written, ordered by content hash.
    Other columns are ignored, and an empty DataFrame produces a valid directory with no shards.
    """
    spark = docs.sparkSession
    folder = prepare_output_dir(spark, folder)
    content_df = docs.select("doc_id", stream.content())
    # The hash mitigates skew: even a doc_id shared by a third of the rows spans several shards.
    sort_keys = ["doc_id", F.xxhash64("content")]
    sorted_df = content_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write_partition = partial(_write_shard, folder=folder, stream=stream, layout=layout)
    schema = _INDEX_SCHEMA.format(content_df.schema[0].dataType.simpleString())
    with step_settings(spark):
        map_partitions(sorted_df, write_partition, schema).write.parquet(
            f"{folder}/index"
        )
    manifest = {"format": FORMAT, "id_bytes": stream.id_bytes, "end_id": stream.end_id}
    manifest["layout"] = asdict(layout)
    files.publish_text(spark, folder, "manifest.json", json.dumps(manifest, indent=2))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    stream: TokenStream,
    layout: PlaneLayout,
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    filename = f"shard-{shard_id:06}-{uuid4().hex}.planes"
    blocks = _iter_blocks(chain([first_batch], batches), stream, layout.block_tokens)
    with create_file(f"{folder}/{filename}") as file:
        for chunk_id, (ids, doc_metadata) in enumerate(blocks):
            entry = {
                "shard": shard_id,
                "chunk": chunk_id,
                "file": filename,
                "offset": file.tell(),
            }
            file.write(layout.compress(ids))
            entry |= {"n_tokens": len(ids), **doc_metadata}
            yield {column: [value] for column, value in entry.items()}


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], stream: TokenStream, block_size: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield blocks of token ids, each with index metadata for the documents that start in it."""
    ids = np.empty(0, f"<u{stream.id_bytes}")
    offsets = np.zeros(1, np.int64)
    doc_ids = []
    for batch in chain(batches, [None]):
        if batch is not None:
            batch_ids, batch_offsets = stream.pack(batch["content"])
            offsets = np.append(offsets, len(ids) + batch_offsets[1:])
            ids = np.append(ids, batch_ids)
            doc_ids = doc_ids + batch.column(0).to_pylist()
        while len(ids) >= (1 if batch is None else block_size):
            n_docs = np.searchsorted(offsets[:-1], block_size)
            doc_metadata = {
                "doc_ids": doc_ids[:n_docs],
                "lengths": np.diff(offsets[: n_docs + 1]),
            }
            yield ids[:block_size], {
                "skip": min(offsets[0], block_size),
                **doc_metadata,
            }
            ids = ids[block_size:]
            offsets = offsets[n_docs:] - block_size
            doc_ids = doc_ids[n_docs:]


def read_token_planes(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read token files into a DataFrame of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` includes the end-of-document id and is
    an array or, if ``packed`` is set, a binary column of little-endian unsigned 32-bit integers.
    A corrupt chunk fails checksum validation.
    """
    if not files.exists(spark, f"{folder}/manifest.json"):
        raise InputError(f"{folder} holds no finished token files")
    manifest = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
    if manifest["format"] != FORMAT:
        raise InputError(f"{folder} has the unknown format {manifest['format']}")
    layout = PlaneLayout(**manifest["layout"])
    index_df = spark.read.parquet(f"{folder}/index")

    sums = {"before": F.col("n_tokens")}
    chunks = with_running_aggregates(
        index_df, [], ["shard", "chunk"], sums=sums, include_current=False
    )
    n_tasks = index_df.count() * layout.block_tokens // _IDS_PER_TASK
    run_id = F.floor(F.col("chunk") / _CHUNKS_PER_RUN)
    chunks = chunks.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism), "shard", run_id
    )
    chunks = chunks.filter("size(lengths) > 0").sortWithinPartitions("shard", "chunk")

    options = {
        "folder": files.qualify_path(spark, folder),
        "id_bytes": manifest["id_bytes"],
    }
    read_partition = partial(_read_documents, layout=layout, packed=packed, **options)
    doc_id_type = index_df.schema["doc_ids"].dataType.elementType.simpleString()
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id {doc_id_type}, start bigint, n_tokens bigint, ids {ids_type}"
    return map_partitions(chunks, read_partition, schema)


def _read_documents(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    layout: PlaneLayout,
    id_bytes: int,
    packed: bool,
) -> Iterator[Columns]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for filename, file_entries in groupby(entries, itemgetter("file")):
        with open_file(f"{folder}/{filename}") as file:
            # Cache the last chunk read: an entry's final document can end in the next one's chunk.
            read_chunk = lru_cache(maxsize=1)(
                partial(layout.read_chunk, file, id_bytes=id_bytes)
            )
            for entry in file_entries:
                offsets = entry["skip"] + lengths_to_offsets(entry["lengths"])
                blocks, file_offset = [], entry["offset"]
                while len(blocks) * layout.block_tokens < offsets[-1]:
                    block, file_offset = read_chunk(file_offset)
                    blocks.append(block)
                ids = np.concatenate(blocks).astype("<i4")
                yield {
                    "doc_id": entry["doc_ids"],
                    "start": entry["before"] + offsets[:-1],
                    "n_tokens": entry["lengths"],
                    "ids": (
                        to_binary_array(ids, 4 * offsets)
                        if packed
                        else to_list_array(ids, offsets)
                    ),
                }
