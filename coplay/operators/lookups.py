"""Broadcast lookup tables within a size limit. Larger tables fall back to a shuffle join."""

from __future__ import annotations

import re
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from coplay.sources import files

# Broadcast size limit for the offers or their neighbour lists: about 3,000 full lists.
OFFER_BYTES = 64 * 2**20

# Multipliers for the size suffixes in Spark config values.
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def broadcast_if_small(df: DataFrame, otherwise: str | None = None) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if it is within Spark's threshold uncompressed.

    Spark estimates exploded rows to be no larger than their source, and without a hint might
    broadcast those instead of the lookup table. ``otherwise`` is the join hint above the threshold.
    """
    return broadcast_if_within_limit(df, _get_broadcast_threshold(df), otherwise)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether :func:`broadcast_if_small` would broadcast a materialized DataFrame."""
    max_bytes = _get_broadcast_threshold(df)
    return (
        _files_within_limit(df, max_bytes)
        and _estimate_uncompressed_bytes(df) <= max_bytes
    )


def broadcast_offers(df: DataFrame) -> DataFrame:
    """Mark materialized offers or their neighbour lists for broadcast if within ``OFFER_BYTES``.

    Their size scales with the campaigns, not the logs. Even with automatic broadcasts disabled,
    joining them should not shuffle a log by app, its most skewed column.
    """
    return broadcast_if_within_limit(df, OFFER_BYTES)


def filter_by_keys(df: DataFrame, key_col: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key_col`` is in ``keys_df``, one column of the offers or their lists."""
    lookup_df = broadcast_offers(keys_df.toDF("_listed"))
    return df.join(lookup_df, F.col(key_col) == F.col("_listed"), "left_semi")


def broadcast_if_within_limit(
    df: DataFrame, max_bytes: int, otherwise: str | None = None
) -> DataFrame:
    """Like :func:`broadcast_if_small`, with ``max_bytes`` in place of Spark's threshold."""
    if not _files_within_limit(df, max_bytes):
        return df.hint(otherwise) if otherwise else df
    # Repeated values can compress 1000x on disk, so check the uncompressed size of small files.
    if _estimate_uncompressed_bytes(df) <= max_bytes:
        return F.broadcast(df)
    # Without a hint, Spark would still broadcast the table based on its file size.
    return df.hint(otherwise or "merge")


def _get_broadcast_threshold(df: DataFrame) -> int:
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold.strip().lower()).groups()
    return int(number) * _BYTE_UNITS[unit]


def _files_within_limit(df: DataFrame, max_bytes: int) -> bool:
    paths = df.inputFiles()
    running_totals = accumulate(
        files.size(df.sparkSession, unquote(path)) for path in paths
    )
    return bool(paths) and all(total <= max_bytes for total in running_totals)


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    [(total_bytes,)] = df.coalesce(1).agg(F.sum(row_bytes)).collect()
    return total_bytes or 0


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    size = F.lit(0).cast("bigint")
    if isinstance(dtype, StringType | BinaryType):
        size += F.octet_length(value)
    elif isinstance(dtype, StructType):
        size += sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, MapType):
        size += _estimate_value_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        size += _estimate_value_bytes(F.map_values(value), ArrayType(dtype.valueType))
    elif isinstance(dtype, ArrayType):
        size = F.aggregate(
            value,
            size,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    return F.zeroifnull(size) + 8
