"""Tests for benchmark decontamination against a brute-force window lookup and equivalent SQL."""

import random

import duckdb
import pytest

from coplay.llm.decontamination import drop_contaminated, find_contamination
from coplay.llm.queries import benchmark_overlap
from coplay.statements import get_sql_statement
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.tables import (
    make_edge_case_docs,
    generate_text,
    table,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark data.
QUESTION = generate_text(30, "question").split()
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:20])),
    (10, "Short-Item number 7"),
    (None, "unnamed"),
    (3, None),
    (4, "?!"),
    (5, "ho " * 12),
    (5, "ho " * 12),
]
TEXTS = [
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:18]),
    ",\n".join(QUESTION[7:17]),
    " ".join(QUESTION[20:] + ["gap"] + QUESTION[:10]),
    f"{generate_text(20_000, 'before')} {' '.join(QUESTION)}",
    "SHORT_ITEM: Number 7, unnamed, short item number 8",
    "ho " * 9,
    "ho " * 500,
]


def assert_matches_reference(spark, rows, items, window=10, gram=5):
    docs_df = with_colliding_columns(table(spark, rows))
    benchmark_df = with_colliding_columns(table(spark, items, ITEMS_SCHEMA))
    expected = plain.contamination([text for _, text in rows], items, window)
    result = find_contamination(docs_df, benchmark_df, window, gram)
    assert_same_rows(
        result, [(row[0], *overlap) for row, overlap in zip(rows, expected)]
    )


def test_finds_exact_word_matches_for_windows_and_short_items(spark):
    assert_matches_reference(
        spark, [*enumerate(TEXTS), (2, TEXTS[2]), *make_edge_case_docs()], BENCHMARK
    )


@pytest.mark.parametrize("gram", [1, 3])
def test_matches_reference_with_saturated_filter_and_shuffle_join(
    spark, configure, monkeypatch, gram
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("coplay.llm.decontamination.FILTER_MOST_BITS", 64)
    rng = random.Random(gram)
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(4, 60)))) for n in range(70)
    ]
    assert_matches_reference(spark, rows[10:], rows[:10], window=6, gram=gram)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK), (list(enumerate(TEXTS[:3])), [])]
)
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    assert_matches_reference(spark, rows, items)


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = with_colliding_columns(
        table(spark, [(1, TEXTS[0]), (1, TEXTS[2]), (None, TEXTS[3]), (2, None)])
    )
    clean_df = drop_contaminated(docs_df, table(spark, BENCHMARK, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [(1, TEXTS[0]), (2, None)])


def test_benchmark_overlap_matches_duckdb_sql(spark, small):
    result = benchmark_overlap(spark, small)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{small}/{name}.parquet'")
        expected = connection.sql(get_sql_statement(benchmark_overlap))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
    assert result.filter("contaminated").count() > 0
