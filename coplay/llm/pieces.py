"""SentencePiece encoding and decoding for DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.llm.arrays import flatten_list_array
from coplay.llm.batches import Columns, with_batch_columns
from coplay.llm.columns import text_col
from coplay.llm.piece_model import PieceModel
from coplay.llm.vocabularies import broadcast_vocabulary


@lru_cache(maxsize=1)
def _load_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def encode_pieces(
    docs: DataFrame, model_file: str, round_trip: bool = False, checked: bool = True
) -> DataFrame:
    """Add or replace ``ids`` with the piece ids of each row's full ``text``, without BOS or EOS.

    Null text is treated as empty and produces no ids. All rows and other columns are preserved.

    Args:
        model_file: Path to a SentencePiece BPE model with byte fallback.
        round_trip: Also add or replace ``decoded`` with the text decoded from the ids.
        checked: Validate every row against the sentencepiece library and fail on a mismatch. This
            catches non-BPE models and can be disabled for a model known to be compatible.
    """
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_file)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        model = _load_model(model_broadcast.value)
        ids = _encode(model, batch["text"], checked)
        return (
            {"ids": ids, "decoded": _decode(model, ids, checked)}
            if round_trip
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_batch_columns(docs, encode_batch, schema, text=text_col())


def decode_pieces(df: DataFrame, model_file: str, checked: bool = True) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from each row's ``ids``.

    A null array is treated as empty, and null ids and control ids produce no text. Each invalid
    UTF-8 byte becomes U+FFFD. An out-of-vocabulary id raises an error. See :func:`encode_pieces`
    for the other arguments.
    """
    model_broadcast = broadcast_vocabulary(df.sparkSession, model_file)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "decoded": _decode(
                _load_model(model_broadcast.value), batch["ids"], checked
            )
        }

    return with_batch_columns(
        df, decode_batch, "decoded string", ids=F.array_compact("ids")
    )


def _encode(model: PieceModel, texts: pa.Array, checked: bool) -> pa.ListArray:
    id_lists = model.encode(texts)
    if checked:
        for text, ids in zip(texts.to_pylist(), _iter_id_lists(id_lists)):
            _check_matches_reference(
                np.array_equal(ids, model.encode_by_library(text)), "encodes", text
            )
    return id_lists


def _decode(model: PieceModel, id_lists: pa.Array, checked: bool) -> list[str]:
    texts = model.decode(id_lists)
    if checked:
        for ids, text in zip(_iter_id_lists(id_lists), texts):
            _check_matches_reference(
                text == model.decode_by_library(ids), "decodes", text
            )
    return texts


def _iter_id_lists(id_lists: pa.Array) -> Iterator[np.ndarray]:
    ids, offsets = flatten_list_array(id_lists)
    return (ids[start:stop] for start, stop in pairwise(offsets))


def _check_matches_reference(matches: bool, action: str, text: str) -> None:
    if not matches:
        raise ValueError(
            f"the sentencepiece library {action} {text[:80]!r} differently"
        )
