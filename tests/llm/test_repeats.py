"""Tests for suffix-array deduplication against a brute-force count of all windows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coplay.llm import winnowing
from coplay.llm.arrays import lengths_to_offsets
from coplay.llm.queries import repeated_passages
from coplay.llm.repeats import remove_repeats, strip_repeated_text
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.tables import (
    make_edge_case_docs,
    generate_text,
    read_table_rows,
    table,
    with_colliding_columns,
)


@given(
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.integers(1, 5),
    st.integers(0, 6),
)
def test_winnow_selects_leftmost_minimum_hash_per_window(
    texts, ngram_size, extra_width
):
    symbols = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    window = ngram_size + extra_width
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(winnowing, "_CHUNK", 7)
        fingerprints = winnowing.winnow(symbols, offsets, ngram_size, window)
    actual = [
        (start, position)
        for _, position, *span in zip(*fingerprints)
        for start in range(*span)
    ]
    starts = [
        start
        for a, b in zip(offsets, offsets[1:])
        for start in range(a, b - window + 1)
    ]
    window_hashes = (
        winnowing.hash_ngrams(symbols[start : start + window], ngram_size)
        for start in starts
    )
    assert actual == [
        (start, start + hashes.argmin()) for start, hashes in zip(starts, window_hashes)
    ]
    assert len(set(fingerprints.position)) == len(fingerprints.position)


def assert_matches_reference(spark, rows, min_bytes):
    result = remove_repeats(with_colliding_columns(table(spark, rows)), min_bytes)
    expected = plain.remove_repeated_spans([text for _, text in rows], min_bytes)
    assert_same_rows(
        result.select("doc_id", "text", "spans", "kept_bytes", "doc", "_row"),
        [(*row, *deduped, "own", "own") for row, deduped in zip(rows, expected)],
    )


def test_removes_injected_repeats_at_exact_byte_offsets(spark):
    rng = random.Random(1)
    source = generate_text(4000, "source")
    texts = []
    for size in (150, 199, 200, 201, 230, 400, 3000):
        passage = rng.randbytes(size).hex()[:size]
        texts += [
            f"{generate_text(30, size)}<{passage}>",
            f"{passage}]{generate_text(9, size + 0.5)}",
        ]
    for seed in range(40):
        start = rng.randrange(3000)
        texts.append(
            generate_text(20, seed) + source[start : start + rng.randrange(120, 420)]
        )
    split_text = generate_text(70, "halves")
    texts += [
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        "ab" * 100,
        "ab" * 101,
        "xyz" * 900,
    ]
    texts.append(f"{generate_text(60, 'twice')} | {generate_text(60, 'twice')}")
    assert_matches_reference(spark, [*enumerate(texts), *make_edge_case_docs()], 200)


@pytest.mark.parametrize("size", [2, 13])
def test_overlapping_repeats_in_binary_alphabet(spark, configure, many_slices, size):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(30)]
    assert_matches_reference(spark, list(enumerate(texts)), size)


def test_span_splitting_multibyte_character_leaves_valid_utf8(spark):
    docs_df = table(spark, [(1, "xé0123456789äy"), (2, "zĩ0123456789öw"), (3, None)])
    assert_same_rows(strip_repeated_text(docs_df, 10), [(1, "xy"), (2, "zw"), (3, "")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_repeated_passages_reports_all_documents(spark, small):
    ids, texts = zip(*read_table_rows(small, "documents", "doc_id", "text"))
    expected = []
    for doc_id, text, (spans, kept_bytes) in zip(
        ids, texts, plain.remove_repeated_spans(texts, 200)
    ):
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(repeated_passages(spark, small), expected)
