"""Parse and compare device uptimes, which are 64-bit integers received as untrusted strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would accept surrounding whitespace, and `$` would allow a trailing newline.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_uptime(raw: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint; null if malformed or out of range."""
    return F.when(raw.cast("string").rlike(_INTEGER_PATTERN), raw.try_cast("bigint"))


def is_malformed(raw: Column) -> Column:
    """Return whether an uptime is non-null but fails to parse."""
    return raw.isNotNull() & parse_uptime(raw).isNull()


def uptime_gap(first: Column, second: Column) -> Column:
    """Return the absolute difference of two uptimes, computed exactly and then cast to double.

    With opposite signs the difference may overflow 64 bits, so that rare case uses decimals.
    """
    same_sign = (first < 0) == (second < 0)
    decimal_diff = (first.cast("decimal(20,0)") - second).cast("double")
    return F.abs(
        F.when(same_sign, (first - second).cast("double")).otherwise(decimal_diff)
    )
