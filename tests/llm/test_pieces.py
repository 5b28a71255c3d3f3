"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coplay.llm.piece_model import PieceModel
from coplay.llm.pieces import decode_pieces, encode_pieces
from coplay.llm.queries import PIECE_MODEL, piece_round_trip
from coplay.llm.vocabularies import resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.tables import (
    make_edge_case_docs,
    read_table_rows,
    table,
    with_colliding_columns,
)

# Small alphabets produce long words and merge ties between identical pairs.
TEXTS = st.one_of(
    st.text(), st.text("the ▁\r", max_size=80), st.text("anes=", min_size=40)
)
IDS = st.one_of(
    st.integers(0, 300), st.integers(0, 31_999), st.sampled_from([1, 2, 198, 172])
)


@cache
def model():
    return PieceModel(Path(resolve_vocabulary_path(PIECE_MODEL)).read_bytes())


@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_library(texts):
    assert model().encode(pa.array(texts)).to_pylist() == model().library.encode(texts)


@given(st.lists(st.lists(IDS, max_size=8), min_size=1, max_size=4))
def test_decode_matches_library(id_lists):
    expected = [model().library.decode(ids) for ids in id_lists]
    assert model().decode(pa.array(id_lists, pa.list_(pa.int32()))) == expected


@given(TEXTS, st.lists(IDS, max_size=30), st.integers(1, 9))
def test_chunked_library_calls_match_single_call(text, ids, chunk_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("coplay.llm.piece_model.PASSAGE", chunk_size)
        assert model().encode_by_library(text).tolist() == model().library.encode(text)
        assert model().decode_by_library(np.array(ids, int)) == model().library.decode(
            ids
        )


def test_edge_case_round_trip_matches_library(spark):
    rows = make_edge_case_docs()
    path = resolve_vocabulary_path(PIECE_MODEL)
    processor = model().library
    encoded_df = encode_pieces(
        with_colliding_columns(table(spark, rows)), path, checked=False
    )
    result = decode_pieces(encoded_df, path).select(
        "doc_id", "ids", "decoded", "_computed"
    )
    ids = [processor.encode(text or "") for _, text in rows]
    assert_same_rows(
        result, [(r[0], i, processor.decode(i), "own") for r, i in zip(rows, ids)]
    )


def test_decode_skips_nulls_and_rejects_out_of_range_ids(spark):
    encoded_df = table(spark, [(None,), ([None, 272],)], "ids array<bigint>")
    decoded_df = decode_pieces(encoded_df, resolve_vocabulary_path(PIECE_MODEL)).select(
        "decoded"
    )
    assert_same_rows(decoded_df, [("",), ("the",)])
    with pytest.raises(ValueError, match="between 0 and 31999"):
        model().decode(pa.array([[32_000]]))


def test_validation_detects_unsupported_model_type(spark, tmp_path):
    # The real model, deliberately altered so that its settings declare the unigram type.
    serialized = Path(resolve_vocabulary_path(PIECE_MODEL)).read_bytes()
    (tmp_path / "altered.model").write_bytes(serialized + b"\x12\x02\x18\x01")
    with pytest.raises(Exception, match="library encodes .* differently"):
        encode_pieces(
            table(spark, make_edge_case_docs()), str(tmp_path / "altered.model")
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(table(spark, []), resolve_vocabulary_path(PIECE_MODEL)).collect()
        == []
    )


def test_piece_round_trip_returns_checksums_for_all_documents(spark, small):
    processor, expected = model().library, []
    for doc_id, text in read_table_rows(small, "documents", "doc_id", "text"):
        ids = processor.encode(text)
        hash_inputs = (",".join(map(str, ids)), processor.decode(ids))
        expected.append(
            (doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in hash_inputs))
        )
    assert_same_rows(piece_round_trip(spark, small), expected)
