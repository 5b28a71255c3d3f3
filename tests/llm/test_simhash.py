"""Tests for SimHash grouping and the trie self-join against an all-pairs comparison."""

import random

import pytest

from coplay.llm.queries import simhash_groups
from coplay.llm.simhash import drop_near_duplicates, near_duplicate_groups
from coplay.llm.trie_join import hamming_links
from coplay.sources.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.tables import (
    make_edge_case_docs,
    generate_text,
    read_table_rows,
    table,
    with_colliding_columns,
)


def signed(key):
    return (key + 2**63) % 2**64 - 2**63


def expected_groups(rows):
    keys = [plain.simhash(text) for _, text in rows]
    groups = plain.hamming_groups(keys)
    ids = [doc_id for doc_id, _ in rows]
    members = (
        [i for i, k in zip(ids, keys) if k in groups[key] and i is not None]
        for key in keys
    )
    return [
        (i, key, min(doc_ids, default=None))
        for i, key, doc_ids in zip(ids, keys, members)
    ]


def make_near_duplicates():
    words = generate_text(900, "original").split()
    edited = [
        " ".join([*words[:idx], "edit", *words[idx + 1 :]]) for idx in range(0, 900, 45)
    ]
    return [
        *enumerate([*edited, edited[0].upper(), "one two", "ONE\ttwo"]),
        *make_edge_case_docs(),
    ]


@pytest.mark.parametrize(
    ("distance", "small_node"), [(0, 8192), (3, 8192), (4, 8192), (3, 1)]
)
def test_trie_join_components_match_all_pairs(spark, monkeypatch, distance, small_node):
    monkeypatch.setattr("coplay.llm.trie_join.SMALL_NODE", small_node)
    rng = random.Random(distance)
    keys = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(700):
        bits = rng.choice([range(64), range(8), range(28, 36), range(56, 64)])
        keys.append(
            rng.choice(keys) ^ sum(1 << b for b in rng.sample(bits, rng.randint(1, 5)))
        )
    keys = set(map(signed, keys))
    keys_df = materialize(table(spark, zip(keys), "key bigint"), "keys")
    edges = hamming_links(keys_df, distance).collect()
    assert plain.groups(keys, edges) == plain.hamming_groups(keys, distance)


def test_dense_cluster_yields_linear_edge_count(spark):
    keys_df = materialize(spark.range(4096).toDF("key"), "keys")
    assert 4095 <= hamming_links(keys_df, 3).count() < 3 * 4096


def test_groups_near_duplicates_and_edge_cases(spark):
    rows = make_near_duplicates()
    result = near_duplicate_groups(with_colliding_columns(table(spark, rows)))
    assert_same_rows(
        result, [(i, signed(key), min_id) for i, key, min_id in expected_groups(rows)]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = make_near_duplicates()
    docs_df = with_colliding_columns(table(spark, rows))
    expected = expected_groups(rows)
    groups = plain.hamming_groups([key for _, key, _ in expected])
    deduped_df = drop_near_duplicates(docs_df)
    actual = [
        (groups[plain.simhash(row.text)], row.doc_id) for row in deduped_df.collect()
    ]
    assert deduped_df.columns == docs_df.columns and len(actual) == len(
        set(groups.values())
    )
    assert set(actual) == {(groups[key], min_id) for _, key, min_id in expected}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_simhash_groups_matches_reference(spark, small):
    expected = expected_groups(read_table_rows(small, "documents", "doc_id", "text"))
    assert_same_rows(
        simhash_groups(spark, small), [(i, f"{k:016x}", c) for i, k, c in expected]
    )
