"""Approximations over run pairs: time gap percentiles, and neighbour lists from pruned pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.operators.activity import get_light_users, build_valid_histories
from coplay.operators.cousage import PAIR_COLUMNS, CoUsage, to_ranking
from coplay.operators.groups import symmetrize_pairs
from coplay.operators.ordering import top_per_key
from coplay.operators.pairs import aggregate_pairs, run_pairs
from coplay.rules import DEFAULT_RULES, LIST_LENGTH, Rules
from coplay.sources.inputs import Inputs


def estimate_gap_percentiles(
    runs: DataFrame, rank_error: float = 0.0005, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate percentiles 1 to 99 of the run pair ``gap``, each to within ``rank_error``.

    Pairs are partially aggregated map-side, so only one small summary per task is shuffled.
    """
    # Only the presence of a game name matters here, so shuffle a flag instead of the name.
    flagged_runs = runs.withColumn("named", F.when(F.col("pkgname").isNotNull(), True))
    histories = build_valid_histories(
        get_light_users(flagged_runs, rules, "named"), rules
    )
    probabilities = [pct / 100 for pct in range(1, 100)]
    summary = run_pairs(histories).agg(
        F.percentile_approx("gap", probabilities, math.ceil(1 / rank_error)).alias(
            "gaps"
        ),
        F.count("*").alias("row_pairs"),
    )
    percentiles = summary.select(F.posexplode("gaps").alias("pct", "gap"), "row_pairs")
    return percentiles.withColumn("pct", F.col("pct") + 1)


def estimate_strong_neighbors(
    usage: CoUsage,
    min_score: float = -3.0,
    tolerance: float = 0.095,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Estimate each game's neighbours scoring at least ``min_score`` from run pairs close in time.

    A run pair is pruned if it contributes less than 2e/m, where m is its history's length. A user
    with a runs of one game and b of another has a*b <= sqrt(a*b) * m/2 such pairs, and sqrt(a*b)
    summed over users is at most sqrt(N1*N2). So 10^value drops by less than e for any input.
    e is chosen so that no returned value underestimates the true one by more than ``tolerance``.
    """
    score_cutoff = min_score - tolerance
    error_budget = 10**min_score - 10**score_cutoff
    is_significant = F.col("contribution") * F.col("length") >= 2 * error_budget
    histories = usage.pair_load.spread(usage.histories, ["user"])
    pairs = run_pairs(histories.withColumn("length", F.size("history")))
    pair_sums = aggregate_pairs(
        pairs.filter(is_significant & (F.col("app1") != F.col("app2")))
    )
    strong_pairs = symmetrize_pairs(
        usage.score(pair_sums).filter(F.col("value") >= score_cutoff), PAIR_COLUMNS
    )
    return to_ranking(
        top_per_key(strong_pairs, ["app1"], [F.desc("value"), "pkg2"], limit)
    )


def approx_uptime_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time gap distribution of contributing pairs, to evaluate the time weighting."""
    return estimate_gap_percentiles(Inputs(spark, data_dir, dated=False).runs)


def approx_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game's high-scoring neighbours with a fraction of the full job's shuffle."""
    return estimate_strong_neighbors(
        CoUsage.of(Inputs(spark, data_dir, dated=False).runs)
    )
