"""Encode text as token id streams with the tokenizers library, and open token files."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from coplay.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_python_list,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
)
from coplay.llm.columns import text_col
from coplay.llm.vocabularies import broadcast_vocabulary
from coplay.llm.words import WHITESPACE_TABLE, EncodedWords
from coplay.sources import files

# Entry count and word length limits for each Python worker's token id cache (about 100 MB).
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32

# Keep calls small: the tokenizers library uses over 100 bytes of memory per input byte.
_BYTES_PER_CALL = 2**12
_SPOT_CHECK_CHARS = 2**14


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer for use in Spark tasks. It does not add special tokens.

    Attributes:
        by_word: Encode each distinct word only once. Valid only for tokenizers that discard
            whitespace and never use context across it. This is several times faster, and tokenizer
            memory scales with the longest word rather than the longest text. Every batch is
            spot-checked.
        plain_specials: Whether to treat special token strings in the input as ordinary text.
    """

    definition: Broadcast[bytes]
    by_word: bool = False
    plain_specials: bool = False

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, **options: bool) -> TextEncoder:
        """Read a ``tokenizer.json`` on the driver and broadcast it."""
        return cls(broadcast_vocabulary(spark, path), **options)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        tokenizer = _get_worker_tokenizer(self.definition.value, self.plain_specials)
        if not self.by_word:
            encoded = [
                np.array(_ids(tokenizer.whole, text), np.int32)
                for text in texts.to_pylist()
            ]
            return to_list_array(
                np.concatenate(encoded),
                lengths_to_offsets([len(ids) for ids in encoded]),
            )
        sample = pc.utf8_slice_codeunits(texts[:1], 0, _SPOT_CHECK_CHARS)
        if tokenizer.by_word(sample).values.to_numpy().tolist() != _ids(
            tokenizer.whole, sample[0].as_py()
        ):
            raise ValueError(
                "this tokenizer looks across white space, so by_word does not suit it"
            )
        return tokenizer.by_word(texts)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _WorkerTokenizer:
    """A full-text tokenizer (``whole``), plus one that emits space tokens so words can be batched."""

    def __init__(self, definition: bytes, plain_specials: bool) -> None:
        self.whole = load_tokenizer(definition)
        self._spaced = load_tokenizer(definition)
        self.whole.encode_special_tokens = self._spaced.encode_special_tokens = (
            plain_specials
        )
        self._spaced.add_tokens([AddedToken(" ", normalized=False)])
        self._remembered: dict[bytes, bytes] = {}

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        words = EncodedWords.split(texts, WHITESPACE_TABLE)
        return words.expand(*self._ids_of_words(to_python_list(words.distinct)))

    def _ids_of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        cached_ids = list(map(self._remembered.get, words))
        misses = [word for word, packed in zip(words, cached_ids) if packed is None]
        new_ids = self._encode_words(misses)
        cacheable = (
            entry
            for entry in zip(misses, new_ids)
            if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        self._remembered.update(
            islice(cacheable, MAX_CACHED_WORDS - len(self._remembered))
        )
        new_ids_iter = iter(new_ids)
        ids_per_word = [
            next(new_ids_iter) if packed is None else packed for packed in cached_ids
        ]
        content, offsets = flatten_binary_array(
            pa.array(ids_per_word, pa.large_binary())
        )
        return content.view(np.int32), offsets // 4

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        chunk_indices = (
            lengths_to_offsets(list(map(len, words)))[:-1] // _BYTES_PER_CALL
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_indices, prepend=-1)).tolist()
        chunks = (
            words[start:stop] for start, stop in pairwise([*chunk_starts, len(words)])
        )
        encoded = (
            _ids(self._spaced, b" ".join(chunk).decode() + " ") for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        is_space = ids == self._spaced.token_to_id(" ")
        offsets = np.append(0, np.flatnonzero(is_space) - np.arange(len(words)))
        return to_python_list(to_binary_array(ids[~is_space], 4 * offsets))


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: bytes, plain_specials: bool) -> _WorkerTokenizer:
    return _WorkerTokenizer(definition, plain_specials)


@dataclass(frozen=True)
class TokenStream:
    """Packs documents into a stream of little-endian token ids, appending ``end_id`` to each document.

    If ``encoder`` is set, it tokenizes the ``text`` column. Otherwise, ids are read from the ``ids``
    column. Null texts and arrays are treated as empty, and null ids are dropped.
    """

    end_id: int
    id_bytes: int = 2
    encoder: TextEncoder | None = None

    def __post_init__(self) -> None:
        if self.id_bytes not in (1, 2, 4) or not 0 <= self.end_id < min(
            256**self.id_bytes, 2**31
        ):
            raise ValueError("ids take 1, 2 or 4 bytes, and end_id must fit them")

    def content(self) -> Column:
        """Return the source column for the token ids."""
        return (text_col() if self.encoder else F.array_compact("ids")).alias("content")

    def pack(self, content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token stream for a batch of documents and the document offsets within it."""
        ids, offsets = flatten_list_array(
            self.encoder.encode(content) if self.encoder else content
        )
        if len(ids) and not 0 <= ids.min() <= ids.max() < min(
            256**self.id_bytes, 2**31
        ):
            raise ValueError(
                f"ids {ids.min()} to {ids.max()} do not fit {self.id_bytes} bytes"
            )
        stream = np.insert(ids.astype(f"<u{self.id_bytes}"), offsets[1:], self.end_id)
        return stream, offsets + np.arange(len(offsets))


def prepare_output_dir(spark: SparkSession, folder: str) -> str:
    """Create the token output directory and return its qualified path. Fail if it is not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    fs, path = _resolve_filesystem(folder := files.qualify_path(spark, folder))
    fs.create_dir(path)
    return folder


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing from within a task, given its fully qualified Spark path."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_output_stream(fs_path, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open an existing file for random-access reads, given a path as in :func:`create_file`."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
