"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from coplay.llm.batches import Columns, with_batch_columns
from coplay.llm.columns import with_join_hint, binary_col, with_row_key
from coplay.llm.trie_join import hamming_links
from coplay.operators.graph import connected_components
from coplay.sources.workspace import leaves_only_result, materialize

SEED = 42

# Number of shingles processed at a time for long texts. The per-bit counts must fit in uint16.
_SHINGLES_PER_BATCH = 2**15


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of ``text`` as a bigint.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle. Text that is null or has no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        hashes = map(
            partial(_compute_simhash, width=shingle_words), batch["text"].to_pylist()
        )
        return {"fingerprint": np.frombuffer(b"".join(hashes), ">i8").astype(np.int64)}

    return with_batch_columns(
        docs, compute_fingerprints, "fingerprint bigint", text=binary_col()
    )


def _compute_simhash(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shifted = [islice(words, shift, None) for shift in range(min(width, len(words)))]
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return np.packbits(votes > 0).tobytes()


@leaves_only_result
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns:
        One row per input row, including duplicates, with ``doc_id``, the ``fingerprint`` from
        :func:`with_fingerprint`, and ``component_id``, the smallest id in the group (null only if
        all ids in the group are null). Other columns are ignored.
    """
    fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    grouped = _with_group_min(fingerprints, F.col("doc_id"), max_distance)
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    A row with the smallest ``doc_id`` is kept, with nulls sorted last.
    """
    docs, row_key = with_row_key(docs)
    texts = docs.select(F.col(row_key).alias("row"), "doc_id", "text")
    duplicates = _surplus_rows(texts, shingle_words, max_distance).toDF(row_key)
    return docs.join(with_join_hint(duplicates), row_key, "left_anti").drop(row_key)


@leaves_only_result
def _surplus_rows(texts: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = with_fingerprint(texts, shingle_words).drop("text")
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint", "row"
    )
    return (
        _with_group_min(fingerprints, sort_key, max_distance)
        .filter("row != least.row")
        .select("row")
    )


def _with_group_min(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Add ``least``, the group minimum of ``value``. Fingerprints are deduplicated for the join."""
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy(F.col("fingerprint").alias("key")).agg(
        F.min(value).alias("least")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    components = connected_components(
        hamming_links(distinct.select("key"), max_distance)
    )

    members = materialize(
        distinct.join(components.toDF("key", "component"), "key"), "linked"
    )
    group_mins = materialize(
        members.groupBy("component").agg(F.min("least").alias("least")), "groups"
    )
    member_mins = (
        members.drop("least")
        .join(with_join_hint(group_mins), "component")
        .select("key", "least")
    )
    min_by_fingerprint = distinct.union(member_mins).groupBy("key").agg(F.min("least"))
    min_by_fingerprint = materialize(
        min_by_fingerprint.toDF("fingerprint", "least"), "least"
    )
    return fingerprints.join(with_join_hint(min_by_fingerprint), "fingerprint")
