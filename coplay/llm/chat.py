"""Format conversations as training examples: rendered text, token ids and a loss mask.

Each conversation is rendered in full and tokenized once, so its ids match what the model will see.
The loss mask is built by binary-searching the tokens' character offsets for the boundaries of each
turn that contributes to the loss.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.llm.arrays import flatten_list_array
from coplay.llm.batches import Columns, with_batch_columns
from coplay.llm.columns import text_col
from coplay.llm.offsets import (
    BYTE_LEVEL_SPLIT,
    OffsetTokenizer,
    Span,
    load_offset_tokenizer,
)
from coplay.llm.vocabularies import broadcast_vocabulary
from coplay.operators.ordering import with_running_aggregates
from coplay.operators.skew import per_key

# Per-turn overhead in characters, added to the role and text lengths when splitting into parts.
_TURN_CHARS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Any marker or ``reserved`` string in a role or text is escaped by inserting a backslash after
    its first character. If backslashes are already present there, one more is added. This makes
    escaping reversible and leaves all other text unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "a control string must not hold a backslash or the start of another"
            )
        if len(set(self.markers)) < len(self.markers):
            raise ValueError("the three markers must differ")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The three strings that delimit turns and roles."""
        return self.turn_start, self.role_end, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return *self.markers, *self.reserved

    @cached_property
    def _places(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls
        )
        return re.compile(rf"({'|'.join(patterns)})(\\?)")

    def escape(self, text: str) -> str:
        """A form of the text in which no control string occurs."""
        return self._places.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._places.sub(r"\1", text)

    def render(
        self, turns: Sequence[dict], learnt: Sequence[str]
    ) -> tuple[str, list[Span]]:
        """Return the rendered conversation and the sorted text spans of the ``learnt`` roles."""
        rendered_turns, spans, offset = [], [], 0
        for turn in turns:
            header = self.turn_start + self.escape(turn["role"]) + self.role_end
            body = self.escape(turn["text"])
            if turn["role"] in learnt and body:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered_turns.append(header + body + self.turn_end)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans


def loss_mask(
    num_tokens: int, get_span: Callable[[int], Span], learnt: Sequence[Span]
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a ``learnt`` span.

    Uses binary search to minimise span lookups, so token spans must be in ascending order.
    """
    mask = np.zeros(num_tokens, bool)
    for start, stop in learnt:
        start_idx = bisect_right(range(num_tokens), start, key=lambda i: get_span(i)[1])
        stop_idx = bisect_left(
            range(num_tokens), stop, start_idx, key=lambda i: get_span(i)[0]
        )
        mask[start_idx:stop_idx] = True
    return mask


@lru_cache(maxsize=1)
def _load_chat_tokenizer(
    definition: bytes, template: ChatTemplate, split: str
) -> OffsetTokenizer:
    """Load the tokenizer with each marker as one token, so no token crosses a turn boundary."""
    tokenizer = load_offset_tokenizer(definition, template.markers, split)
    if unescaped := tokenizer.special_tokens - set(template.controls):
        raise ValueError(
            f"the template must reserve the special tokens {sorted(unescaped)}"
        )
    return tokenizer


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    learnt: Sequence[str] = ("assistant",),
    part_chars: int = 2**19,
    split: str = BYTE_LEVEL_SPLIT,
) -> DataFrame:
    """Render and tokenize conversations from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Turns are ordered by ``turn``, nulls last, then by role and text. Null roles and texts become
    empty strings, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.

    To bound row size, conversations longer than ``part_chars`` characters are split into parts at
    turn boundaries. Since markers are single tokens, concatenating the parts' ids in order gives
    the same ids as tokenizing the full text.

    Args:
        tokenizer_file: A ``tokenizer.json``, or a ``.tiktoken`` rank file, which is faster.
        split: Pre-tokenization regex for a rank file. Merges apply only within each match.

    Returns:
        ``conv_id``; ``part`` (ascending from 0); ``short``, true if the conversation is below the
        limit and so has only one part; the ``formatted`` text; its token ``ids``; and
        ``loss_mask``, true for the text tokens of the ``learnt`` roles.
    """
    normalized = turns.select(
        "conv_id", "turn", text_col("role").alias("role"), text_col().alias("text")
    )
    turn_size = {"before": F.length("role") + F.length("text") + _TURN_CHARS}
    order = [F.asc_nulls_last("turn"), "role", "text"]

    def group_into_parts(rows: DataFrame, hot: bool) -> DataFrame:
        with_offsets = with_running_aggregates(
            rows, ["conv_id"], order, turn_size, sliced=hot, include_current=False
        )
        part = F.floor(F.col("before") / part_chars).alias("part")
        sorted_turns = F.sort_array(F.collect_list(F.struct("before", "role", "text")))
        is_short = F.max(F.col("before") + turn_size["before"]) < part_chars
        return with_offsets.groupBy("conv_id", part).agg(
            is_short.alias("short"), sorted_turns.alias("turns")
        )

    vocab_broadcast = broadcast_vocabulary(turns.sparkSession, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokenizer = _load_chat_tokenizer(vocab_broadcast.value, template, split)
        result = {"formatted": [], "ids": [], "loss_mask": []}
        for conversation in batch["turns"].to_pylist():
            text, spans = template.render(conversation, learnt)
            ids, get_span = tokenizer.encode(text)
            result["formatted"].append(text)
            result["ids"].append(ids)
            result["loss_mask"].append(loss_mask(len(ids), get_span, spans))
        return result

    parts = per_key(normalized, ["conv_id"], group_into_parts)
    schema = "formatted string, ids array<int>, loss_mask array<boolean>"
    return with_batch_columns(parts, encode_batch, schema, turns=F.col("turns")).drop(
        "turns"
    )


def decode_conversations(
    formatted: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    split: str = BYTE_LEVEL_SPLIT,
) -> DataFrame:
    """Decode formatted conversations for auditing, using only ``ids`` and ``loss_mask``.

    Adds or replaces ``turns`` (``role``, ``text``) and ``loss_text`` (all text where the mask is
    true), both unescaped. With a lossless tokenizer they match the original input.
    """
    vocab_broadcast = broadcast_vocabulary(formatted.sparkSession, tokenizer_file)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        (ids, offsets), (masks, _) = flatten_list_array(
            batch["ids"]
        ), flatten_list_array(batch["mask"])
        decode_row = partial(
            _decode_conversation,
            _load_chat_tokenizer(vocab_broadcast.value, template, split),
            template,
        )
        turns, texts = zip(
            *map(decode_row, *(np.split(flat, offsets[1:-1]) for flat in (ids, masks)))
        )
        return {"turns": list(turns), "loss_text": list(texts)}

    schema = "turns array<struct<role: string, text: string>>, loss_text string"
    return with_batch_columns(
        formatted, decode_batch, schema, ids=F.col("ids"), mask=F.col("loss_mask")
    )


def _decode_conversation(
    tokenizer: OffsetTokenizer,
    template: ChatTemplate,
    ids: np.ndarray,
    mask: np.ndarray,
) -> tuple[list[tuple[str, str]], str]:
    @cache
    def decode_span(start: int, stop: int) -> str:
        return template.unescape(tokenizer.decode(ids[start:stop].tolist()))

    boundaries = zip(
        *(np.flatnonzero(ids == m).tolist() for m in tokenizer.marker_ids), strict=True
    )
    loss_spans = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    turns = [
        (decode_span(start + 1, sep), decode_span(sep + 1, end))
        for start, sep, end in boundaries
    ]
    return turns, "".join(decode_span(start, stop) for start, stop in loss_spans)
