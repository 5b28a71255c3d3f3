"""Ranking diagnostics: drift, parameter sensitivity, popularity bias and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.functions.measures import affinity_score, safe_divide
from coplay.functions.nulls import all_not_null
from coplay.operators.apps import AppIndex
from coplay.operators.audience import to_neighbor_lists
from coplay.operators.cousage import PAIR_COLUMNS, CoUsage, neighbor_sort_order
from coplay.operators.days import get_latest_load_date, split_by_age
from coplay.operators.groups import symmetrize_pairs, collect_bounded_groups
from coplay.operators.ordering import top_per_key, with_running_aggregates
from coplay.operators.pairs import run_pairs
from coplay.rules import DEFAULT_RULES, LIST_LENGTH, WAVES, WIDEST_WAVE, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize


def compare_lists(early: DataFrame, late: DataFrame) -> DataFrame:
    """Measure the overlap between each game's top-N neighbor lists in two rankings."""
    entries = early.withColumn("late", F.lit(False)).union(
        late.withColumn("late", F.lit(True))
    )
    is_late = F.col("late")
    is_first = F.col("rn") == 1
    union_size = F.size(F.collect_set("pkg2name"))
    intersection_size = F.count("*") - union_size
    return entries.groupBy(F.col("pkg1name").alias("pkgname")).agg(
        F.count_if(~is_late).cast("int").alias("early_count"),
        F.count_if(is_late).cast("int").alias("late_count"),
        intersection_size.cast("int").alias("shared"),
        (intersection_size / union_size).alias("jaccard"),
        F.max(F.when(is_first & ~is_late, F.col("pkg2name"))).alias("early_first"),
        F.max(F.when(is_first & is_late, F.col("pkg2name"))).alias("late_first"),
    )


def sweep_activity_limit(
    runs: DataFrame, limits: Sequence[int] = (25, 50, 100), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare pair volume and neighbor lists across several values of ``max_runs``.

    ``links`` counts the entries in all neighbor lists, and ``kept_links`` counts those also
    present at the baseline ``rules.max_runs``, which must be one of ``limits``.
    """
    if rules.max_runs not in limits:
        raise ValueError(
            f"limits must include {rules.max_runs}, the limit to compare with"
        )
    usage = CoUsage.of(runs, replace(rules, max_runs=max(limits)))
    usage = replace(usage, users=usage.users.withColumn("n", F.size("runs")))
    scored = _score_under_limits(usage, limits)

    active_user_counts = [
        F.struct(
            F.lit(limit).alias("max_runs"),
            F.count_if(F.col("n").between(rules.min_runs, limit - 1)).alias("users"),
        )
        for limit in limits
    ]
    pairs = symmetrize_pairs(scored, PAIR_COLUMNS, self_copies=0)
    links = top_per_key(
        pairs, ["app1", "max_runs"], neighbor_sort_order(rules), LIST_LENGTH
    )
    in_baseline = F.count_if(F.col("max_runs") == rules.max_runs).over(
        Window.partitionBy("app1", "app2")
    )
    metric_dfs = [
        usage.users.agg(F.array(*active_user_counts).alias("counts")).select(
            F.inline("counts")
        ),
        scored.select("max_runs", "row_pairs", F.lit(1).alias("name_pairs")),
        links.select(
            "max_runs", F.lit(1).alias("links"), in_baseline.alias("kept_links")
        ),
    ]
    metric_cols = ["users", "row_pairs", "name_pairs", "links", "kept_links"]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("max_runs")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
    )


def _score_under_limits(usage: CoUsage, limits: Sequence[int]) -> DataFrame:
    """Score pairs for each ``max_runs``, generating and shuffling them once for all limits."""
    run_count = F.col("n")
    limit_index = F.col("place")
    limit_aggregates = [
        F.struct(
            F.lit(limit).alias("max_runs"),
            F.count_if(run_count < limit).alias("row_pairs"),
            F.sum(F.when(run_count < limit, F.col("contribution"))).alias("pair_sum"),
        )
        for limit in limits
    ]
    pairs = run_pairs(usage.pair_load.spread(usage.histories, ["user"]))
    pair_sums = pairs.groupBy("app1", "app2").agg(
        F.array(*limit_aggregates).alias("evidence")
    )
    score = affinity_score(
        F.col("pair_sum"), F.col("num1")[limit_index], F.col("num2")[limit_index]
    )
    return (
        _index_under_limits(usage, limits)
        .describe(materialize(pair_sums, "pair-sums"))
        .select("*", F.posexplode("evidence").alias("place", "under"))
        .select("*", "under.*")
        .filter(F.col("row_pairs") > 0)
        .withColumn("value", score)
    )


def _index_under_limits(usage: CoUsage, limits: Sequence[int]) -> AppIndex:
    """Return the game index with ``num`` as an array of popularity counts, one per limit."""
    over_limit_counts = [F.count_if(F.col("n") > limit) for limit in limits]
    excluded = (
        usage.users.filter(F.col("n") > min(limits))
        .select(F.explode("runs.app").alias("app"), "n")
        .groupBy("app")
        .agg(F.array(*over_limit_counts).alias("excluded"))
    )
    popularity_counts = (
        F.col("num") - F.zeroifnull(F.col("excluded")[i]) for i in range(len(limits))
    )
    games = usage.games.rows.join(excluded, "app", "left").withColumn(
        "num", F.array(*popularity_counts)
    )
    return replace(usage.games, rows=materialize(games.drop("excluded"), "games"))


def measure_exposure(usage: CoUsage) -> DataFrame:
    """Return each game's popularity and its total, top-ranked and mutual neighbor listings."""
    name_cols = ("pkg1name", "pkg2name")
    unordered_pair_window = Window.partitionBy(
        F.least(*name_cols), F.greatest(*name_cols)
    )
    listings = (
        usage.related()
        .withColumn("both_ways", F.count("*").over(unordered_pair_window) == 2)
        .groupBy(F.col("pkg2name").alias("pkgname"))
        .agg(
            F.count("*").alias("listed_by"),
            F.count_if(F.col("rn") == 1).alias("first_for"),
            F.count_if("both_ways").alias("mutual"),
        )
    )
    histogram = with_running_aggregates(
        usage.popularity.groupBy("num").count(),
        [],
        [F.desc("num")],
        sums={"ahead": F.col("count")},
        include_current=False,
    )
    ranks = histogram.select("num", (F.col("ahead") + 1).alias("popularity_rank"))
    return (
        usage.popularity.join(materialize(ranks, "ranks"), "num")
        .join(listings, "pkgname", "left")
        .select("pkgname", "num", "popularity_rank", "listed_by", "first_for", "mutual")
        .fillna(0)
    )


def backtest_waves(
    runs: DataFrame,
    installs: DataFrame,
    test_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each wave's hit rate and mean reciprocal rank on recent first-time installs.

    The last ``test_days`` load dates are held out; the ranking and each user's prior installs come
    from earlier data. An install is a test case if its game is ranked and its user has a prior
    install. It is a hit if one of those prior installs is among the game's top ``k`` neighbors.
    """
    end_date = get_latest_load_date(installs)
    train_runs, _ = split_by_age(runs, end_date, test_days)
    by_user_app = installs.filter(all_not_null("aid", "pkg")).groupBy("aid", "pkg")
    neighbor_lists, first_installs = run_concurrently(
        runs.sparkSession,
        lambda: materialize(
            to_neighbor_lists(CoUsage.of(train_runs, rules).top(WIDEST_WAVE)), "lists"
        ),
        lambda: materialize(by_user_app.agg(F.min("dt").alias("dt")), "first-installs"),
    )
    prior_installs, test_installs = split_by_age(first_installs, end_date, test_days)
    rank, case_count = F.col("rn"), F.count("*")
    metrics = [
        F.struct(
            F.lit(k).alias("k"),
            case_count.alias("cases"),
            F.count_if(rank <= k).alias("hits"),
            safe_divide(F.count_if(rank <= k), case_count).alias("hit_rate"),
            F.avg(F.when(rank <= k, 1 / rank).otherwise(0)).alias("mrr"),
        )
        for k in WAVES
    ]
    ranked_cases = _rank_cases(
        test_installs.join(neighbor_lists, "pkg", "left_semi"),
        prior_installs,
        neighbor_lists,
    )
    return ranked_cases.agg(F.array(*metrics).alias("scores")).select(
        F.inline("scores")
    )


def _rank_cases(
    test_installs: DataFrame, prior_installs: DataFrame, neighbor_lists: DataFrame
) -> DataFrame:
    """Per test (``aid``, ``pkg``), find the best neighbor rank ``rn`` of the user's prior installs.

    Users without prior installs are dropped. Each case expands the smaller of the user's apps and
    the game's neighbor list, which avoids a Cartesian product of old and new apps for shared ids.
    """
    user_apps = collect_bounded_groups(
        prior_installs, "aid", F.col("pkg"), WIDEST_WAVE, "apps"
    )
    cases = materialize(
        test_installs.join(user_apps, "aid").select("aid", "pkg", "apps"), "cases"
    )
    by_apps = cases.select(
        "aid", "pkg", F.explode_outer("apps").alias("neighbor")
    ).join(neighbor_lists, ["pkg", "neighbor"], "left")
    by_list = (
        cases.filter(F.col("apps").isNull())
        .drop("apps")
        .join(neighbor_lists, "pkg")
        .join(
            prior_installs.withColumnRenamed("pkg", "neighbor"),
            ["aid", "neighbor"],
            "left_semi",
        )
    )
    return (
        by_apps.unionByName(by_list).groupBy("aid", "pkg").agg(F.min("rn").alias("rn"))
    )


def neighbor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's neighbors over the last 15 load dates with those from earlier data."""
    runs = Inputs(spark, data_dir).runs
    periods = split_by_age(runs, get_latest_load_date(runs), 15)
    early, late = run_concurrently(
        spark, *(partial(CoUsage.of, period) for period in periods)
    )
    return compare_lists(early.related(), late.related())


def activity_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pair volume and neighbor lists when the per-user run limit is halved or doubled."""
    return sweep_activity_limit(Inputs(spark, data_dir, dated=False).runs)


def neighbor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's exposure with its popularity to validate the popularity penalty."""
    return measure_exposure(CoUsage.of(Inputs(spark, data_dir, dated=False).runs))


def next_install_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of the last week's game installs each wave would have predicted."""
    inputs = Inputs(spark, data_dir)
    return backtest_waves(inputs.runs, inputs.installs)
