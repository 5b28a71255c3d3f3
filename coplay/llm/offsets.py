"""Tokenizers that report character offsets for each token and never split marker tokens."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Sequence

import numpy as np
import tiktoken
from tokenizers import AddedToken

from coplay.llm.token_ids import load_tokenizer

# Character offsets as (start, end), with the end exclusive.
Span = tuple[int, int]

# The token ids of a text, and a function that maps a token index to its span.
Encoded = tuple[np.ndarray, Callable[[int], Span]]

# The standard pre-tokenization pattern for byte-level BPE. Whitespace is matched in blocks because
# the regex engine's backtracking stack is limited to a million entries.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256})*\s{1,256}(?!\S)|\s+"
)


class JsonTokenizer:
    """Tokenizer for any ``tokenizer.json``. Markers missing from the vocabulary are appended."""

    def __init__(self, definition: bytes, markers: Sequence[str]) -> None:
        self._library = tokenizer = load_tokenizer(definition)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.special_tokens = {token.content for token in added_tokens if token.special}
        tokenizer.add_special_tokens(
            [AddedToken(marker, normalized=False) for marker in markers]
        )
        # Disable the post-processor, which may trim whitespace from the offsets.
        tokenizer.post_processor = None
        self.marker_ids = [tokenizer.token_to_id(marker) for marker in markers]

    def encode(self, text: str) -> Encoded:
        """Return the token ids and a span lookup that uses the offsets from ``tokenizers``."""
        encoding = self._library.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), encoding.token_to_chars

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text."""
        return self._library.decode(ids, skip_special_tokens=False)


class RankTokenizer:
    """Tokenizer for a ``.tiktoken`` rank file.

    The id after the highest rank is reserved for end-of-text, and the marker ids follow it.

    Tokens reproduce the text byte for byte, so offsets are cumulative sums of token lengths. This
    is about five times as fast as tracking offsets through a ``tokenizer.json``.
    """

    special_tokens: frozenset[str] = frozenset()

    def __init__(
        self, definition: bytes, markers: Sequence[str], split_pattern: str
    ) -> None:
        lines = map(bytes.split, definition.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in filter(None, lines)}
        marker_to_id = {
            marker: i for i, marker in enumerate(markers, max(ranks.values()) + 2)
        }
        self._library = tiktoken.Encoding(
            "ranks",
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens=marker_to_id,
        )
        self.marker_ids = list(marker_to_id.values())

        # For each token id, count the characters that start in the token and those it overlaps.
        self._begun, self._touched = np.zeros((2, self._library.n_vocab), np.int64)
        for token, token_id in (
            ranks | {m.encode(): i for m, i in marker_to_id.items()}
        ).items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._begun[token_id] = is_continuation.count(False)
            self._touched[token_id] = is_continuation.count(False) + any(
                is_continuation[:1]
            )

    def encode(self, text: str) -> Encoded:
        """Return the token ids and a span lookup.

        A character split across several tokens is included in the span of each.
        """
        ids = self._library.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        ends = np.cumsum(self._begun[ids])
        starts = ends - self._touched[ids]
        return ids, lambda token_idx: (starts.item(token_idx), ends.item(token_idx))

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text."""
        return self._library.decode(ids)


OffsetTokenizer = JsonTokenizer | RankTokenizer


def load_offset_tokenizer(
    definition: bytes, markers: Sequence[str], split_pattern: str = BYTE_LEVEL_SPLIT
) -> OffsetTokenizer:
    """Load a tokenizer from the contents of a ``tokenizer.json`` or ``.tiktoken`` file.

    ``split_pattern`` applies only to ``.tiktoken`` files, which have no pre-tokenization pattern.
    """
    if definition.lstrip().startswith(b"{"):
        return JsonTokenizer(definition, markers)
    return RankTokenizer(definition, markers, split_pattern)
