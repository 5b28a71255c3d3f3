"""Tests that long texts are processed in full with memory bounded by a small multiple of their size."""

import tracemalloc
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from coplay.llm import piece_model, repeats, token_ids
from coplay.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from coplay.llm.vocabularies import resolve_vocabulary_path
from tests.llm.tables import generate_text

TEXT = " ".join([generate_text(5000, "long")] * 40)


def test_sentencepiece_processes_full_text_in_chunks():
    model = piece_model.PieceModel(
        Path(resolve_vocabulary_path(PIECE_MODEL)).read_bytes()
    )
    model.library = Mock(wraps=model.library)
    ids = model.encode_by_library(TEXT)
    assert np.array_equal(ids, model.encode(pa.array([TEXT])).values)
    assert model.decode_by_library(ids) == TEXT
    for calls in (
        model.library.encode.call_args_list,
        model.library.decode.call_args_list,
    ):
        assert len(calls) > 1 and all(
            len(c.args[0]) < 1.1 * piece_model.PASSAGE for c in calls
        )


def test_per_word_encoding_limits_tokenizer_input_size(spark, monkeypatch):
    text = " ".join([TEXT, *(f"{i}{'x' * 2000}" for i in range(100))])
    full_text_encoder, word_encoder = (
        token_ids.TextEncoder.from_file(
            spark, resolve_vocabulary_path(WORD_TOKENIZER), by_word=by_word
        )
        for by_word in (False, True)
    )
    expected = full_text_encoder.encode(pa.array([text]))
    monkeypatch.setattr(token_ids, "_ids", encode_spy := Mock(wraps=token_ids._ids))
    assert word_encoder.encode(pa.array([text])) == expected
    assert max(len(call.args[1]) for call in encode_spy.call_args_list) < 20_000


def test_removal_boundaries_use_bounded_memory():
    size = 10**7
    tracemalloc.start()
    boundaries = repeats._get_removal_boundaries(
        np.array([0]), np.array([size]), np.arange(5, 305), 200
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert boundaries == [0, 204, 305, size + 199] and peak_bytes < 4 * size
