"""Helpers that normalise any document table into the form the operators expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from coplay.operators.lookups import broadcast_if_small
from coplay.sources.workspace import materialize


def text_col(name: str = "text") -> Column:
    """Return a column as valid UTF-8. Nulls become empty strings; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def binary_col(name: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique bigint row key, and return the DataFrame and the key column's name.

    The key is a copy of ``doc_id`` if that is a unique, non-null integer. Otherwise a surrogate key
    is generated, and the result is materialized so that all consumers see the same keys.
    """
    key = unique_column_name(docs, "_row")
    ids = docs.select("doc_id")
    invalid_ids = ids.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    if isinstance(ids.schema[0].dataType, IntegralType) and not invalid_ids.count():
        return docs.withColumn(key, F.col("doc_id").cast("bigint")), key
    return (
        materialize(docs.withColumn(key, F.monotonically_increasing_id()), "numbered"),
        key,
    )


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Hint a materialized DataFrame as a join's build side: broadcast if small, else shuffle hash.

    Both strategies avoid sorting the larger side, which often holds full document text. If that
    side is shuffled, adaptive query execution splits its skewed partitions.
    """
    return broadcast_if_small(materialized_df, otherwise="shuffle_hash")
