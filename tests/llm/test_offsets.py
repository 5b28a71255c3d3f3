"""Tests that offsets derived from token lengths match those of the tokenizers library."""

from functools import cache
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coplay.llm.offsets import load_offset_tokenizer
from coplay.llm.vocabularies import resolve_vocabulary_path
from tests.llm.tables import EDGE_CASE_TEXTS

MARKERS = ("<|one|>", "<|two|>")
BLANKS = [char * size for char in " \n" for size in (1, 2, 255, 256, 257, 512, 513)]
FRAGMENTS = [
    *MARKERS,
    *BLANKS,
    *(text for text in EDGE_CASE_TEXTS[1:] if "<|" not in text),
]


@cache
def tokenizer(name):
    return load_offset_tokenizer(
        Path(resolve_vocabulary_path(name)).read_bytes(), MARKERS
    )


def tokens(name, text):
    ids, get_span = tokenizer(name).encode(text)
    return [(token_id, get_span(idx)) for idx, token_id in enumerate(ids.tolist())]


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=8)).map("".join))
def test_tiktoken_and_json_formats_produce_same_ids_and_spans(text):
    assert tokens("byte_bpe_50k.tiktoken", text) == tokens("byte_bpe_50k.json", text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@pytest.mark.parametrize("repeated", [" ", "\n ", "ab", "7", "漢"])
def test_million_character_word_round_trips_with_full_span(name, repeated):
    text = repeated * (1_100_000 // len(repeated)) + "x"
    ids, get_span = tokenizer(name).encode(text)
    assert tokenizer(name).decode(ids.tolist()) == text
    assert (get_span(0)[0], get_span(len(ids) - 1)[1]) == (0, len(text))
