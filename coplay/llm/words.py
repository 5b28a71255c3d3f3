"""Dictionary-encode a batch of texts so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coplay.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
)

_BYTES = [bytes([value]) for value in range(256)]

# Tables for ``bytes.translate`` that map word delimiters to spaces.
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWERCASE_ALNUM_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


@dataclass(frozen=True)
class EncodedWords:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        distinct: The distinct words, as bytes.
        codes: The words of all texts in order, as indices into ``distinct``.
        bounds: Each text's start offset in ``codes``, followed by the last text's end offset.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        """Dictionary-encode a flat array of words, given the offsets of each text."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array, table: bytes) -> EncodedWords:
        """Tokenize texts by applying the translation ``table`` and splitting on spaces."""
        data, offsets = flatten_binary_array(texts)
        data = np.frombuffer(data.tobytes().translate(table), np.uint8)
        in_word = np.pad(data != ord(" "), 1)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        stops = np.flatnonzero(is_boundary & in_word[:-1])
        words = to_binary_array(data[in_word[1:-1]], lengths_to_offsets(stops - starts))
        return cls.of(words, np.searchsorted(starts, offsets))

    def expand(self, values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Expand the value lists of the distinct words into one concatenated list per text."""
        values, offsets = flatten_list_array(
            to_list_array(values, offsets).take(self.codes)
        )
        return to_list_array(values, offsets[self.bounds])
