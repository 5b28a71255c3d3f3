"""Tests that exact queries match their reference SQL and that all queries handle empty input."""

import pytest

from coplay.queries import QUERIES
from coplay.statements import get_sql_statement
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_sql_statement(query)]
MAIN_PIPELINE_QUERIES = [
    "neighbor_ranking_job",
    "audience_wave_tables",
    "targeting_report_job",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward, name):
    assert_matches_sql(QUERIES[name](spark, awkward), QUERIES[name], awkward)


@pytest.mark.parametrize("name", MAIN_PIPELINE_QUERIES)
def test_main_pipeline_matches_sql_on_typical_tables(spark, medium, name):
    assert_matches_sql(QUERIES[name](spark, medium), QUERIES[name], medium)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_typical_tables(spark, small, name):
    assert_matches_sql(QUERIES[name](spark, small), QUERIES[name], small)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    result = QUERIES[name](spark, empty)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, QUERIES[name], empty)
    else:
        assert result.collect() == []
