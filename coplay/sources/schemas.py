"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EVENT_COLUMNS = {"aid": "string", "pkg": "string", "ts": "timestamp_ntz", "dt": "date"}

COLUMNS = {
    "app_runs": {
        "aid": "string",
        "pkgname": "string",
        "uptime": "string",
        "gp": "string",
        "dt": "date",
    },
    "device_installs": _EVENT_COLUMNS,
    "ad_shows": _EVENT_COLUMNS,
    "ad_clicks": _EVENT_COLUMNS,
    "ad_installs": _EVENT_COLUMNS,
    "offers": {"pkg": "string"},
    "ad_test_groups": {**_EVENT_COLUMNS, "arm": "string"},
}

_TIME_COLUMNS = ("ts", "dt")

# Alternative source types accepted for a column. They are cast to the declared type.
_CASTABLE_TYPES = {
    "uptime": ("bigint", "int", "smallint", "tinyint"),
    "ts": ("timestamp",),
}


class InputError(ValueError):
    """Raised when an input table is missing, lacks a column, or contains invalid values."""


def schema_of(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def conform_to_schema(df: DataFrame, table: str, dated: bool = True) -> DataFrame:
    """Validate an input table's schema, then select and cast its declared columns.

    If ``dated`` is false, ``ts`` and ``dt`` are neither required nor returned.

    Raises:
        InputError: If columns are missing or have incompatible types. The message lists them all.
    """
    expected = {
        name: dtype
        for name, dtype in COLUMNS[table].items()
        if dated or name not in _TIME_COLUMNS
    }
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for name, dtype in expected.items():
        if name not in actual:
            errors.append(f"column {name} is missing")
        elif actual[name] not in (dtype, *_CASTABLE_TYPES.get(name, ())):
            errors.append(f"column {name} is {actual[name]}, not {dtype}")
    if errors:
        raise InputError(f"{table}: {'; '.join(errors)}")
    return df.select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in expected.items())
    )
