"""Exact substring deduplication using prefix doubling over a sparse suffix array.

A byte is removed if it lies in a *window* of ``min_bytes`` bytes that also occurs elsewhere.
Ranking the suffix at every byte would shuffle 100x the corpus size, so only suffixes at *anchors*
are ranked. Anchors are content-defined positions, so they are the same in every copy of a window.

1. The text between consecutive anchors, a *phrase*, is the first symbol of its suffix.
2. Spark sorts and reranks the pairs (rank, rank ``offset`` anchors later), doubling the offset on
   each iteration. A suffix drops out once it is unique, or once it is still tied after
   ``min_bytes`` bytes, which confirms that all of those bytes are repeated.
3. Repeat boundaries fall between anchors. The few windows that consist of tied phrases but extend
   past the confirmed bytes are ranked individually against all windows with the same first phrase.

There are no false negatives. Phrases and individual windows are identified by 64-bit hashes, and a
collision causes a false positive only if the colliding strings also share their adjacent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from coplay.llm.arrays import flatten_binary_array, flatten_list_array
from coplay.llm.batches import BatchTransform, Columns, map_batches, with_batch_columns
from coplay.llm.columns import (
    with_join_hint,
    binary_col,
    unique_column_name,
    with_row_key,
)
from coplay.llm.spans import merge_ranges
from coplay.llm.winnowing import winnow
from coplay.operators.skew import per_key
from coplay.sources.workspace import (
    leaves_only_result,
    materialize,
    materialize_with_count,
    scratch_scope,
)

_PHRASE_SCHEMA = (
    "doc bigint, start int, next int, name bigint, first int, stop int, reach int"
)


@dataclass(frozen=True)
class _WindowParams:
    """The ``window`` size in bytes, and derived sizes that guarantee a full phrase per window."""

    window: int

    @property
    def gram(self) -> int:
        """Size of the byte n-gram hashed to select anchors. A phrase includes its end anchor's."""
        return max(1, self.window // 6)

    @property
    def surroundings(self) -> int:
        """Size in bytes of the winnowing window from which an anchor is selected."""
        return (self.window + self.gram) // 2

    def is_past_threshold(self) -> Column:
        """Return whether the ranked prefix of a suffix is at least one window long."""
        return F.col("next") + self.gram - F.col("start") >= self.window


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove from ``text`` every byte covered by a repeated substring of ``min_bytes`` bytes.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are computed on the original input and never cross document boundaries. Each row is a
    separate document regardless of ``doc_id``, so duplicate rows match each other. Null text is
    treated as empty.

    Returns:
        Every row of ``docs``, with two columns added or replaced: ``spans``, the maximal removed
        byte ranges (``start``, exclusive ``stop``), and ``kept_bytes``, the remaining bytes.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        spans, kept_segments = zip(*_split_at_repeats(batch, min_bytes))
        return {
            "spans": list(spans),
            "kept_bytes": [b"".join(parts) for parts in kept_segments],
        }

    schema = "spans array<struct<start: int, stop: int>>, kept_bytes binary"
    return _apply_repeat_removal(docs, min_bytes, remove_spans, schema)


def strip_repeated_text(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Replace ``text`` with the bytes :func:`remove_repeats` keeps. Other columns are unchanged.

    Partial characters at the boundary of a removed span are also dropped, so text stays valid UTF-8.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        decode = partial(bytes.decode, errors="ignore")
        return {
            "text": [
                "".join(map(decode, parts))
                for _, parts in _split_at_repeats(batch, min_bytes)
            ]
        }

    return _apply_repeat_removal(docs, min_bytes, remove_spans, "text string")


def _apply_repeat_removal(
    docs: DataFrame, min_bytes: int, transform: BatchTransform, schema: str
) -> DataFrame:
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    docs, row_key = with_row_key(docs)
    texts = docs.select(F.col(row_key).alias("doc"), binary_col().alias("text"))
    repeats_col = unique_column_name(docs, "_found")
    repeats = _find_repeats(texts, _WindowParams(min_bytes)).toDF(row_key, repeats_col)
    joined = docs.join(with_join_hint(repeats), row_key, "left")
    array_cols = {
        name: F.col(repeats_col)[name] for name in ("firsts", "stops", "unique")
    }
    return with_batch_columns(
        joined, transform, schema, text=binary_col(), **array_cols
    ).drop(row_key, repeats_col)


@leaves_only_result
def _find_repeats(texts: DataFrame, sizes: _WindowParams) -> DataFrame:
    """Return, per ``doc``, the ranges of window offsets to remove and the ``unique`` exceptions."""
    with scratch_scope() as keep:
        tied = _find_duplicate_phrases(texts, sizes)
        confirmed = keep(
            _double_prefixes(tied.select("doc", "start", "next", "rank"), sizes)
        )
        candidates = keep(
            materialize(_find_candidate_ranges(tied, confirmed, sizes), "stretches")
        )
    passages = _compared_passages(texts, candidates, sizes)
    fan_out = sizes.surroundings - sizes.gram + 1
    unique_windows = per_key(
        passages, ["rank"], lambda df, _hot: _find_unique_windows(df, sizes), fan_out
    )

    confirmed_offsets = confirmed.select(
        "doc", "start", F.col("stop") - sizes.window + 1
    )
    ranges = (
        candidates.filter("open")
        .select("doc", "first", "stop")
        .union(confirmed_offsets)
    )
    combined = ranges.unionByName(unique_windows, allowMissingColumns=True)
    source_cols = {"firsts": "first", "stops": "stop", "unique": "unique"}
    agg_expr = F.struct(
        *(F.collect_list(column).alias(name) for name, column in source_cols.items())
    )
    return combined.repartition("doc").groupBy("doc").agg(agg_expr.alias("found"))


def _find_duplicate_phrases(texts: DataFrame, sizes: _WindowParams) -> DataFrame:
    """Materialize and return the phrases that occur more than once, with their ``rank``."""
    with scratch_scope() as keep:
        phrases = map_batches(
            texts, partial(_split_into_phrases, sizes=sizes), _PHRASE_SCHEMA
        )
        return keep(_rerank(materialize(phrases, "phrases"), ["name"]))


def _split_into_phrases(batch: pa.RecordBatch, sizes: _WindowParams) -> Columns:
    """Return one row per phrase, spanning from anchor ``start`` to anchor ``next``.

    The phrase is the first complete phrase of each window that starts in [``first``, ``stop``).
    Windows that start before ``reach`` do not depend on any later phrase.
    """
    content, offsets = flatten_binary_array(batch["text"])
    anchors = winnow(content, offsets, sizes.gram, sizes.surroundings)
    indices = np.flatnonzero(anchors.text[:-1] == anchors.text[1:])
    starts = anchors.position[indices]
    next_starts = anchors.position[indices + 1]
    slices = map(slice, starts.tolist(), (next_starts + sizes.gram).tolist())
    hashes = map(xxh3_64_intdigest, map(content.tobytes().__getitem__, slices))
    doc_offsets = offsets[anchors.text[indices]]
    return {
        "doc": batch["doc"].take(anchors.text[indices]),
        "start": starts - doc_offsets,
        "next": next_starts - doc_offsets,
        "name": np.fromiter(hashes, np.uint64, len(indices)).view(np.int64),
        "first": anchors.first[indices] - doc_offsets,
        "stop": anchors.stop[indices] - doc_offsets,
        "reach": anchors.stop[indices + 1]
        - doc_offsets
        - (sizes.window - sizes.surroundings),
    }


@leaves_only_result
def _rerank(suffixes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace the ``key`` of materialized suffixes with its ``rank``, dropping unique suffixes.

    Equal keys are aggregated before the shuffle and sorted as a single row, so even a passage that
    appears in a third of all documents causes no skew. Only ties matter, so each partition is
    sorted and ranked independently.
    """
    duplicate_keys = (
        suffixes.groupBy(*key).count().filter("count > 1").sortWithinPartitions(*key)
    )
    ranks = materialize(
        duplicate_keys.select(*key, F.monotonically_increasing_id().alias("rank")),
        "ranks",
    )
    return suffixes.join(with_join_hint(ranks), list(key)).drop(*key)


@leaves_only_result
def _double_prefixes(tied: DataFrame, sizes: _WindowParams) -> DataFrame:
    """Return the merged byte ranges (``doc``, ``start``, ``stop``) of long tied prefixes."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    confirmed_dfs, offset = [], 1
    while True:
        confirmed_dfs.append(tied.filter(sizes.is_past_threshold()))
        lead_suffix = F.lead(F.struct("start", "next", "rank"), offset).over(doc_window)
        pairs = (
            tied.withColumn("ahead", lead_suffix)
            .filter(
                ~sizes.is_past_threshold() & (F.col("ahead.start") == F.col("next"))
            )
            .selectExpr(
                "doc", "start", "ahead.next", "rank AS head", "ahead.rank AS tail"
            )
        )
        pairs, pair_count = materialize_with_count(pairs, "rank-pairs")
        if not pair_count:
            break
        tied = _rerank(pairs, ["head", "tail"])
        offset = 2 * offset

    prefixes = reduce(DataFrame.unionByName, confirmed_dfs)
    return merge_ranges(prefixes.withColumn("stop", F.col("next") + sizes.gram), "doc")


def _find_candidate_ranges(
    tied: DataFrame, confirmed: DataFrame, sizes: _WindowParams
) -> DataFrame:
    """Return the start offset ranges [``first``, ``stop``) of windows whose phrases are all tied.

    ``rank`` is the rank of their first phrase. ``open`` flags ranges that cover bytes not yet
    confirmed as repeated.
    """
    desc_window = Window.partitionBy("doc").orderBy(F.desc("start"))
    is_run_end = ~F.lag("start").over(desc_window).eqNullSafe(F.col("next"))
    candidates = (
        tied.withColumn("reach", F.when(is_run_end, F.col("reach")))
        .withColumn("stop", F.least("stop", F.min("reach").over(desc_window)))
        .filter("first < stop")
        .select("doc", "first", "stop", "rank")
    )
    confirmed_ranges = confirmed.selectExpr("doc", "start AS first", "stop AS proven")
    confirmed_stop = F.max("proven").over(Window.partitionBy("doc").orderBy("first"))
    return (
        candidates.unionByName(confirmed_ranges, allowMissingColumns=True)
        .withColumn(
            "open", F.zeroifnull(confirmed_stop) < F.col("stop") - 1 + sizes.window
        )
        .filter("proven IS NULL")
        .drop("proven")
    )


@leaves_only_result
def _compared_passages(
    texts: DataFrame, stretches: DataFrame, sizes: _WindowParams
) -> DataFrame:
    """Extract the distinct passages of ``open`` ranges and of all ranges sharing their ``rank``.

    For an open ``passage`` with ``copies`` = 1, ``doc`` and ``first`` give its location.
    """
    open_ranks = materialize(
        stretches.filter("open").select("rank").distinct(), "open-ranks"
    )
    ranges_by_doc = (
        stretches.join(with_join_hint(open_ranks), "rank", "left_semi")
        .groupBy("doc")
        .agg(
            F.collect_list(F.struct("first", "stop", "rank", "open")).alias("stretches")
        )
    )
    length = F.col("stop") - F.col("first") - 1 + sizes.window
    return (
        texts.join(with_join_hint(materialize(ranges_by_doc, "compared")), "doc")
        .select("doc", "text", F.inline("stretches"))
        .groupBy(
            "rank", F.substring("text", F.col("first") + 1, length).alias("passage")
        )
        .agg(
            F.count("*").alias("copies"),
            F.max(F.when(F.col("open"), F.col("doc"))).alias("doc"),
            F.max("first").alias("first"),
        )
    )


def _find_unique_windows(passages: DataFrame, sizes: _WindowParams) -> DataFrame:
    """Return the ``doc`` and offset (``unique``) of windows in open passages that occur only once.

    If the passages are partitioned by rank, windows are generated and counted without a shuffle.
    """
    shifts = F.explode(F.sequence(F.lit(0), F.length("passage") - sizes.window))
    return (
        passages.withColumn("shift", shifts)
        .groupBy(
            "rank", F.xxhash64(F.substring("passage", F.col("shift") + 1, sizes.window))
        )
        .agg(
            F.sum("copies").alias("copies"),
            F.max("doc").alias("doc"),
            F.max(F.col("first") + F.col("shift")).alias("unique"),
        )
        .filter("copies = 1 AND doc IS NOT NULL")
        .select("doc", "unique")
    )


def _split_at_repeats(
    batch: pa.RecordBatch, window_size: int
) -> Iterator[tuple[list[tuple], list[bytes]]]:
    """Yield the removed spans and the remaining segments of each text."""
    flattened = [
        flatten_list_array(batch[name]) for name in ("firsts", "stops", "unique")
    ]
    for i, text in enumerate(batch["text"].to_pylist()):
        starts, stops, unique_offsets = (
            values[offsets[i] : offsets[i + 1]] for values, offsets in flattened
        )
        bounds = (
            _get_removal_boundaries(starts, stops, unique_offsets, window_size)
            if len(starts)
            else []
        )
        kept_segments = [
            text[start:stop]
            for start, stop in zip([0, *bounds[1::2]], [*bounds[::2], None])
        ]
        yield list(zip(bounds[::2], bounds[1::2])), kept_segments


def _get_removal_boundaries(
    starts: np.ndarray, stops: np.ndarray, unique_offsets: np.ndarray, window_size: int
) -> list[int]:
    """Return alternating start and stop offsets of the merged byte ranges of repeated windows."""
    is_repeated = np.zeros(stops.max(), bool)
    for start, stop in zip(starts.tolist(), stops.tolist()):
        is_repeated[start:stop] = True
    is_repeated[unique_offsets] = False
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    byte_stops = run_stops - 1 + window_size
    is_new_range = run_starts > np.append(-1, byte_stops)[:-1]
    return (
        np.column_stack(
            [run_starts[is_new_range], byte_stops[np.roll(is_new_range, -1)]]
        )
        .ravel()
        .tolist()
    )
