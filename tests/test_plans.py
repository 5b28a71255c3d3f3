"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from coplay.operators.activity import get_light_users, build_valid_histories
from coplay.operators.audience import audience, offer_lists
from coplay.operators.cousage import CoUsage
from coplay.operators.lookups import broadcast_if_small
from coplay.operators.pairs import run_pairs
from coplay.operators.rates import count_events_by_user
from coplay.plans import targeting
from coplay.plans.targeting.delivery import choose_offers
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize
from tests.compare import assert_matches_sql


@pytest.fixture
def inputs(spark, small, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    return Inputs(spark, small)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)
        return plan

    return explain


def get_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_run_pairs_scan_once_and_limit_heavy_users_before_single_shuffle(
    inputs, plan_of
):
    plan = plan_of(run_pairs(build_valid_histories(get_light_users(inputs.runs))))
    assert (
        get_shuffle_keys(plan) == ["aid"]
        and plan.count("FileScan") == 1
        and "Join" not in plan
    )
    assert plan.index("Exchange") < plan.index("row_number(), 51, Partial")
    assert "StringStartsWith(gp,game_)" in plan
    assert (
        "ReadSchema: struct<aid:string,pkgname:string,uptime:string,gp:string>" in plan
    )


def test_top_n_limit_is_applied_before_shuffle(inputs, plan_of):
    plan = plan_of(CoUsage.of(inputs.runs).related())
    assert plan.index("Exchange") < plan.index("row_number(), 20, Partial")
    assert "partial_sum" in plan


def test_installs_are_shuffled_once_by_user(inputs, plan_of):
    lists = offer_lists(inputs.runs, inputs.offers)
    for df in (audience(inputs.installs, lists), choose_offers(inputs.installs, lists)):
        plan = plan_of(df)
        assert get_shuffle_keys(plan).count("aid") == 1 and "SortMergeJoin" not in plan


def test_offer_ctr_report_reads_only_pkg_column(spark, small, inputs, plan_of):
    plan = plan_of(targeting.offer_ctr_report(spark, small))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<pkg:string>"}
    assert get_shuffle_keys(plan) == ["pkg"]


def test_offer_joins_avoid_sort_merge_join(inputs, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lists = offer_lists(inputs.runs, inputs.offers)
    for df in (
        count_events_by_user(inputs.ads(), inputs.offers),
        audience(inputs.installs, lists),
    ):
        assert "SortMergeJoin" not in plan_of(df)


def test_user_best_offers_matches_sql_without_broadcast(
    spark, awkward, configure, plan_of, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("coplay.operators.lookups.OFFER_BYTES", 0)
    result = targeting.user_best_offers(spark, awkward)
    assert "Broadcast" not in plan_of(result)
    assert_matches_sql(result, targeting.user_best_offers, awkward)


@pytest.mark.parametrize("nested", [False, True])
def test_broadcast_decision_uses_data_size_not_file_size(
    spark, configure, plan_of, nested
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")

    def get_plan_for_name_length(length):
        name = F.lit("x" * length)
        value = F.array(F.struct(name)) if nested else name
        lookup = materialize(spark.range(2000).withColumn("name", value), "lookup")
        return plan_of(spark.range(10**9).join(broadcast_if_small(lookup), "id"))

    assert "Broadcast" in get_plan_for_name_length(20)
    assert "Broadcast" not in get_plan_for_name_length(2000)
