"""Small test tables. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate and output columns.
COLLIDING_COLUMNS = """_row _computed _found _host _template _score doc row key start rank ids score spans
    fingerprint content part before count id window""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces   and\ttabs\r\nEND ",
    "Grüße, ΟΔΟΣ İstanbul 漢字かな 🙂🙂 é ́x \x00\x1c  ▁▁ �",
    "<s> </s> <unk> <0x41> <|endoftext|> it's <|startoftext|>x",
    "=" * 700,
    " " * 300 + "x",
]


def table(spark, rows, schema: str = DOCS_SCHEMA, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from rows, with up to ``num_partitions`` partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        num_partitions
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``COLLIDING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {name: F.lit("own") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def generate_text(num_words: int, seed: int | str) -> str:
    """Generate deterministic text made of synthetic words."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es é ö ción".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_docs(first_id: int = 1000) -> list[tuple]:
    """Build rows with edge-case texts, a long text, null and duplicate IDs, and a duplicate row."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(40_000, "long")], first_id))
    duplicate = (-5, generate_text(80, "repeated"))
    return [
        *rows,
        duplicate,
        duplicate,
        (-5, generate_text(80, "same id")),
        (None, generate_text(80, "no id")),
    ]


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(Path(folder, f"{name}.parquet"), columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
