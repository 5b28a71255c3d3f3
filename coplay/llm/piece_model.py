"""Batch encoding and decoding with SentencePiece BPE models.

Encoding starts with one symbol per character. The merge candidates are the adjacent symbol pairs
that form a piece. The highest-scoring pair is merged (leftmost on ties), and the two resulting
pairs are considered as new candidates, until none remain. Out-of-vocabulary characters fall back
to their UTF-8 bytes.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from coplay.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    ranges,
)
from coplay.llm.words import EncodedWords

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Words of up to this many characters use the vectorized merge; longer ones use a heap.
SHORT_WORD_LENGTH = 48

# sentencepiece uses about 50 bytes of memory per character, so longer texts and id lists are
# passed to it in consecutive chunks of roughly this length.
PASSAGE = 2**17

# Sentinel for a position outside the word, or for a symbol merged into its left neighbor.
_NONE = -1

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_WORD_SEPARATOR_PATTERN = re.compile(r"(?<=\w) (?=\w)")


class PieceModel:
    """A SentencePiece BPE model with byte fallback.

    The sentencepiece library parses the model, normalizes text and serves as the reference
    implementation for validation.
    """

    def __init__(self, model_proto: bytes) -> None:
        self.library = sp = SentencePieceProcessor(model_proto=model_proto)
        self.size = sp.get_piece_size()
        self._byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(sp.is_byte, self._byte_ids.tolist())):
            raise ValueError("the SentencePiece model has no byte fallback")
        self._is_control = np.array(sp.is_control(list(range(self.size))))
        reserved_ids = {*self._byte_ids, *np.flatnonzero(self._is_control), sp.unk_id()}
        vocab = {
            sp.id_to_piece(i): i for i in range(self.size) if i not in reserved_ids
        }
        self._splits_at_spaces = not any(
            SPACE in piece.lstrip(SPACE) for piece in vocab
        )
        self._adds_space = sp.normalize("a").startswith(SPACE)
        self._adjacent = np.unique(
            [ord(a) << 32 | ord(b) for p in vocab for a, b in pairwise(p)]
        )
        self._prepare_merges(vocab)
        self._prepare_surfaces(vocab)

    def _prepare_merges(self, vocab: dict[str, int]) -> None:
        # A character's symbol is its piece id, or vocabulary size + code point if it has no piece.
        self._symbols = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        symbols = {
            char: self.size + ord(char) for piece in vocab for char in piece
        } | vocab
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
        self._merges = {
            (symbols[piece[:i]], symbols[piece[i:]]): (
                -self.library.get_score(piece_id),
                piece_id,
            )
            for piece, piece_id in vocab.items()
            for i in range(1, len(piece))
            if piece[:i] in symbols and piece[i:] in symbols
        }
        self._pair_keys = pd.Index([left << 32 | right for left, right in self._merges])
        # Append a sentinel entry for pairs that do not form a piece (lookup index -1).
        costs, merged_ids = zip(*self._merges.values(), (np.inf, _NONE))
        self._costs, self._results = np.array(costs, np.float32), np.array(
            merged_ids, np.int32
        )

    def _prepare_surfaces(self, vocab: dict[str, int]) -> None:
        surfaces = {i: piece.replace(SPACE, " ").encode() for piece, i in vocab.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        surfaces[self.library.unk_id()] = self.library.decode(
            [self.library.unk_id()]
        ).encode()
        self._surfaces = pa.array([surfaces.get(i, b"") for i in range(self.size)])
        self._has_added_space, self._has_letters = np.zeros((2, self.size), bool)
        self._has_letters[[i for piece, i in vocab.items() if piece.strip(SPACE)]] = (
            True
        )
        if self._adds_space:
            self._has_added_space[
                [i for piece, i in vocab.items() if piece[0] == SPACE]
            ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        words = self._split(
            [self.library.normalize(text) for text in texts.to_pylist()]
        )
        data, _ = flatten_binary_array(words.distinct)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(words.distinct.cast(pa.large_string())).to_numpy()
        symbols = self._symbols[code_points]
        word_offsets = lengths_to_offsets(lengths)

        segment_offsets = self._cut_long_words(code_points, word_offsets)
        merged = self._merge_short_words(symbols, segment_offsets)
        for i in np.flatnonzero(np.diff(segment_offsets) > SHORT_WORD_LENGTH):
            segment = slice(segment_offsets[i], segment_offsets[i + 1])
            merged[segment] = self._merge_long_word(symbols[segment].tolist())
        return words.expand(*self._to_ids(merged, word_offsets))

    def _split(self, normalized_texts: list[str]) -> EncodedWords:
        """Split before each run of spaces, provided no piece (and so no merge) can cross there."""
        data, text_offsets = flatten_binary_array(
            pa.array(normalized_texts, pa.large_string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            byte0, byte1, byte2 = SPACE.encode()
            is_space = (
                (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
            )
            is_boundary[: len(is_space)] = is_space
            is_boundary[3 : 3 + len(is_space)] &= ~is_space
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        return EncodedWords.of(
            to_binary_array(data, splits), np.searchsorted(splits, text_offsets)
        )

    def _cut_long_words(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Split long words further, between characters that are never adjacent in any piece."""
        lengths = np.diff(offsets)
        positions = ranges(
            offsets[:-1][lengths > SHORT_WORD_LENGTH] + 1,
            lengths[lengths > SHORT_WORD_LENGTH] - 1,
        )
        keys = (
            code_points[positions - 1].astype(np.int64) << 32 | code_points[positions]
        )
        return np.sort(np.append(offsets, positions[~np.isin(keys, self._adjacent)]))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pair_keys.get_indexer(keys.ravel()).reshape(keys.shape)

    def _merge_short_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to all words of the same length at once, longest first.

        Each merge shortens a word by one symbol, so it carries over to the next iteration.
        """
        merged = np.full_like(symbols, _NONE)
        lengths = np.diff(offsets)
        pending = ()
        for width in range(SHORT_WORD_LENGTH, 0, -1):
            starts = offsets[:-1][lengths == width]
            rows = np.full((len(starts), width + 2), _NONE, np.int32)
            rows[:, 1:-1] = symbols[starts[:, None] + np.arange(width)]
            pairs = self._pairs(rows[:, :-1], rows[:, 1:])
            if pending:
                starts, rows, pairs = map(
                    np.concatenate, zip(pending, (starts, rows, pairs))
                )

            row_idx = np.arange(len(rows))
            best_pos = self._costs[pairs].argmin(axis=1)
            piece_ids = self._results[pairs[row_idx, best_pos]]
            done = piece_ids == _NONE
            merged[starts[done, None] + np.arange(width)] = rows[done, 1:-1]

            row_idx = row_idx[~done]
            best_pos = best_pos[~done]
            piece_ids = piece_ids[~done]
            rows[row_idx, best_pos + 1] = piece_ids
            pairs[row_idx, best_pos - 1] = self._pairs(
                rows[row_idx, best_pos - 1], piece_ids
            )
            pairs[row_idx, best_pos + 1] = self._pairs(
                piece_ids, rows[row_idx, best_pos + 2]
            )
            mask = np.repeat(~done[:, None], width + 2, axis=1)
            mask[row_idx, best_pos] = False
            compacted = rows[mask].reshape(-1, width + 1), pairs[mask[:, :-1]].reshape(
                -1, width
            )
            pending = (starts[row_idx], *compacted)
        return merged

    def _merge_long_word(self, word: list[int]) -> list[int]:
        """Apply BPE merges to one word using a heap of candidates, skipping stale entries."""
        symbols = [_NONE, *word, _NONE]
        prev_idx = list(range(-1, len(word) + 1))
        next_idx = list(range(1, len(word) + 3))

        def get_candidate(left: int) -> tuple | None:
            merge = self._merges.get((symbols[left], symbols[next_idx[left]]))
            return merge and (merge[0], left, merge[1])

        heap = list(filter(None, map(get_candidate, range(len(word)))))
        heapify(heap)
        while heap:
            _, left, piece_id = best = heappop(heap)
            if best == get_candidate(left):
                right = next_idx[left]
                symbols[left], symbols[right] = piece_id, _NONE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for candidate in filter(
                    None, (get_candidate(prev_idx[left]), get_candidate(left))
                ):
                    heappush(heap, candidate)
        return symbols[1:-1]

    def _to_ids(
        self, merged: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_oov = merged >= self.size
        oov_chars = (
            (merged[is_oov] - self.size).astype("<u4").tobytes().decode("utf-32-le")
        )
        oov_bytes, char_offsets = flatten_binary_array(
            pa.array(list(oov_chars), pa.string())
        )
        counts = (merged != _NONE).astype(np.int64)
        counts[is_oov] = np.diff(char_offsets)
        ids = np.repeat(merged, counts)
        id_offsets = lengths_to_offsets(counts)
        ids[ranges(id_offsets[:-1][is_oov], counts[is_oov])] = self._byte_ids[oov_bytes]
        return ids, id_offsets[offsets]

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of piece ids to text."""
        ids, list_offsets = flatten_list_array(id_lists)
        if not ((0 <= ids) & (ids < self.size)).all():
            raise ValueError(f"piece ids must lie between 0 and {self.size - 1}")
        data, offsets = flatten_binary_array(self._surfaces.take(ids))
        # A UTF-8 sequence cannot span a control id, so decode the runs between them separately.
        splits = np.union1d(list_offsets, np.flatnonzero(self._is_control[ids]) + 1)
        run_offsets = np.searchsorted(splits, list_offsets).tolist()
        texts = []
        for first, last in zip(run_offsets, run_offsets[1:]):
            runs = []
            for start, stop in zip(splits[first:last], splits[first + 1 : last + 1]):
                if not self._is_control[ids[start]]:
                    skip_space = not runs and self._has_added_space[ids[start]]
                    runs.append(
                        _decode_utf8(
                            data[offsets[start] + skip_space : offsets[stop]].tobytes()
                        )
                    )
            texts.append("".join(runs))
        return texts

    def encode_by_library(self, text: str) -> np.ndarray:
        """Encode a text with the sentencepiece library, in chunks where possible.

        The space before each chunk is dropped because the library restores it as a dummy prefix.
        """
        chunks = []
        start = 0
        can_split = self._splits_at_spaces and self._adds_space
        while can_split and (
            separator := _WORD_SEPARATOR_PATTERN.search(text, start + PASSAGE)
        ):
            chunks.append(text[start : separator.start()])
            start = separator.end()
        encoded = map(self.library.encode, [*chunks, text[start:]])
        return np.concatenate([np.array(ids, np.int32) for ids in encoded])

    def decode_by_library(self, ids: np.ndarray) -> str:
        """Decode ids with the sentencepiece library, splitting long inputs into chunks.

        The library strips each chunk's leading space, so the results are joined with spaces.
        """
        if len(ids) <= PASSAGE:
            return self.library.decode(ids.tolist())
        nonblank = self._has_letters[ids]
        starts = 1 + np.flatnonzero(
            nonblank[:-1] & nonblank[1:] & self._has_added_space[ids[1:]]
        )
        splits = starts[np.diff(starts // PASSAGE, prepend=0) > 0]
        return " ".join(
            self.library.decode(chunk.tolist()) for chunk in np.split(ids, splits)
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
