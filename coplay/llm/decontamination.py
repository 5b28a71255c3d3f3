"""Detect benchmark contamination in training documents using winnowing.

Both sides select the minimum k-gram hash of each word window as its fingerprint. Identical windows
select the same fingerprint, so a join on fingerprints finds every shared window. Each hit is then
expanded to the windows that selected it, and these are compared word for word, so hash collisions
cannot affect the result.

The documents are read once and never shuffled. A bitmap filter built from the benchmark's
fingerprints discards nearly all document fingerprints map-side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from coplay.llm.arrays import to_list_array, lengths_to_offsets, ranges
from coplay.llm.batches import Columns, map_partitions
from coplay.llm.columns import with_join_hint, text_col, with_row_key
from coplay.llm.spans import merge_ranges, total_length
from coplay.llm.winnowing import hash_ngrams, winnow
from coplay.llm.words import LOWERCASE_ALNUM_TABLE, EncodedWords
from coplay.sources.workspace import (
    leaves_only_result,
    materialize,
    materialize_with_metrics,
)

# Filter bits per benchmark fingerprint, capped at 32 MB in total. A more saturated filter only
# passes more false positives to the join.
FILTER_BITS_PER_FINGERPRINT = 1024
FILTER_MOST_BITS = 2**28

# ``context`` starts at word ``start`` and covers all ``length``-word windows that selected the
# fingerprint. Each text also has a sentinel row of length 0, whose ``start`` is its word count.
_FINGERPRINT_SCHEMA = (
    "row bigint, length int, fingerprint bigint, start int, context array<string>"
)


@dataclass(frozen=True)
class _FingerprintFilter:
    """Bitmap filter over a benchmark's fingerprints, along with its window ``lengths``."""

    lengths: Sequence[int]
    cells: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: DataFrame, count: int, lengths: Sequence[int]
    ) -> _FingerprintFilter:
        num_cells = (
            min((count + 1) * FILTER_BITS_PER_FINGERPRINT, FILTER_MOST_BITS) // 64
        )
        cell = F.pmod(F.shiftright("fingerprint", 6), F.lit(num_cells)).alias("cell")
        bits = F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
        nonzero_cells = fingerprints.groupBy(cell).agg(bits).toArrow()
        cells = np.zeros(num_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(lengths, cells)

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            self.cells[(fingerprints >> 6) % len(self.cells)] >> (fingerprints & 63) & 1
            == 1
        )


@leaves_only_result
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find windows of benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any ``window`` consecutive words of an item; a shorter, non-empty item is a single window.
    ``gram``, the number of words per fingerprint, affects performance but never the result.

    Null texts have no words. Item ids are compared as strings, with null treated as the empty
    string. Each document row is checked independently of its id, and other columns are ignored.

    Returns:
        One row per row of ``docs``: ``doc_id``; ``n_words``; ``spans``, the maximal word ranges
        covered by matching windows (``start``, exclusive ``stop``); ``n_hit``, the number of words
        in those spans; and ``item_ids``, the matching items, sorted as strings.
    """
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least 1")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("id"), text_col().alias("text"))
    test_fingerprints, metrics = materialize_with_metrics(
        _compute_fingerprints(items, window, gram).filter("length > 0"),
        "test-fingerprints",
        count=F.count("*"),
        lengths=F.collect_set("length"),
    )
    texts = docs.select(F.col("doc_id").alias("id"), text_col().alias("text"))
    train_fingerprints = _compute_fingerprints(
        texts, window, gram, _FingerprintFilter.of(test_fingerprints, **metrics)
    )
    train_fingerprints = materialize(train_fingerprints, "training-fingerprints")

    test_windows = materialize(
        _expand_to_windows(test_fingerprints).select("window", "id").distinct(),
        "test-windows",
    )
    test_keys = with_join_hint(
        materialize(test_fingerprints.select("fingerprint").distinct(), "test-keys")
    )
    hits = train_fingerprints.filter("length > 0").join(
        test_keys, "fingerprint", "left_semi"
    )
    # Aggregate first so that a window repeated within a document is joined to its items only once.
    train_windows = (
        _expand_to_windows(hits)
        .groupBy("row", "window")
        .agg(F.collect_list("span").alias("spans"))
    )
    matches = materialize(
        train_windows.join(with_join_hint(test_windows), "window").drop("window"),
        "matches",
    )

    item_ids = matches.groupBy("row").agg(
        F.sort_array(F.collect_set("id")).alias("item_ids")
    )
    spans = F.coalesce("spans", F.array())
    return (
        train_fingerprints.filter("length = 0")
        .join(_merge_spans(matches).join(item_ids, "row"), "row", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("start").cast("bigint").alias("n_words"),
            spans.alias("spans"),
            total_length(spans).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, preserving all columns."""
    docs, row_key = with_row_key(docs)
    contamination = find_contamination(
        docs.select(F.col(row_key).alias("doc_id"), "text"), benchmark, window
    )
    contaminated_keys = materialize(
        contamination.filter("n_hit > 0").select(F.col("doc_id").alias(row_key)),
        "leaked",
    )
    return docs.join(with_join_hint(contaminated_keys), row_key, "left_anti").drop(
        row_key
    )


def _compute_fingerprints(
    texts: DataFrame,
    window: int,
    gram: int,
    prefilter: _FingerprintFilter | None = None,
) -> DataFrame:
    """Compute benchmark item fingerprints, or document fingerprints that pass ``prefilter``."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(prefilter)

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for text_idx, columns in _winnow_texts(
                batch["text"], window, gram, broadcast_filter.value
            ):
                yield {
                    "id": batch["id"].take(text_idx),
                    "row": batch["row"].take(text_idx),
                    **columns,
                }

    schema = f"id {texts.schema['id'].dataType.simpleString()}, {_FINGERPRINT_SCHEMA}"
    keyed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    return map_partitions(keyed_texts, winnow_batches, schema)


def _winnow_texts(
    texts: pa.Array, window: int, gram: int, prefilter: _FingerprintFilter | None
) -> Iterator[tuple[np.ndarray, Columns]]:
    words = EncodedWords.split(texts, LOWERCASE_ALNUM_TABLE)
    word_counts = np.diff(words.bounds)
    nulls = pa.nulls(len(texts))
    sentinels = {
        "length": 0 * word_counts,
        "fingerprint": nulls,
        "start": word_counts,
        "context": nulls,
    }
    yield np.arange(len(texts)), sentinels

    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[words.codes]
    window_lengths = np.minimum(word_counts, window)
    for length in (
        prefilter.lengths if prefilter else set(window_lengths.tolist()) - {0}
    ):
        selected = winnow(word_hashes, words.bounds, min(gram, length), length)
        fingerprints = hash_ngrams(word_hashes, min(gram, length))[
            selected.position
        ].view(np.int64)
        mask = (
            prefilter.passes(fingerprints)
            if prefilter
            else window_lengths[selected.text] == length
        )
        text_idx = selected.text[mask]
        context_starts = selected.first[mask]
        context_lengths = selected.stop[mask] - context_starts + length - 1
        context = words.distinct.take(
            words.codes[ranges(context_starts, context_lengths)]
        )
        columns = {
            "length": np.full(len(text_idx), length),
            "fingerprint": fingerprints[mask],
            "start": context_starts - words.bounds[text_idx],
            "context": to_list_array(context, lengths_to_offsets(context_lengths)),
        }
        yield text_idx, columns


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per ``window`` that selected it, with its ``span``."""
    length, shift = F.col("length"), F.col("shift")
    start = F.col("start") + shift
    shifts = F.explode(F.sequence(F.lit(0), F.size("context") - length))
    return fingerprints.withColumn("shift", shifts).withColumns(
        {
            "window": F.array_join(F.slice("context", shift + 1, length), " "),
            "span": F.struct(start.alias("start"), (start + length).alias("stop")),
        }
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge the matched ``spans`` of each ``row`` into a sorted list of maximal spans."""
    merged = merge_ranges(matches.select("row", F.inline("spans")).distinct(), "row")
    spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return merged.groupBy("row").agg(spans.alias("spans"))
