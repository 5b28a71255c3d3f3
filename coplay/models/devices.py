"""Detect device ids that are shared, automated or generating click spam.

The fixed run-count limit also excludes heavy players and misses low-activity ids. This model uses
a separate signal for each anomaly type and estimates its baseline from all devices.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.nulls import all_not_null
from coplay.models.outcome import ModelResult, finalize_result, model_job
from coplay.operators.activity import is_game
from coplay.operators.rates import AdLogs, union_ad_events, sum_event_counts
from coplay.operators.skew import per_key
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize, create_scratch_folder

# Quantile used to estimate a signal's spread; robust to a small fraction of anomalous ids.
TAIL_QUANTILE = 0.98

# Lower bound on the spread, for signals that are constant across nearly all devices.
MIN_SPREAD = 0.5


def compute_device_features(
    runs: DataFrame, ads: AdLogs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute activity features for every non-null ``aid`` in the logs.

    Returns:
        ``aid``; ``runs``; ``runs_per_day`` between its first and last load date; ``tastes``, the
        effective number of categories among its games; ``shows``, ``clicks`` and ``installs``; and
        ``unshown_clicks``, the sum over apps of clicks in excess of impressions.
    """
    valid_runs = runs.filter(all_not_null("aid")).select("aid", "pkgname", "gp", "dt")
    play_features = per_key(
        valid_runs, ["aid"], lambda df, _hot: _compute_play_features(df, rules)
    )
    excess_clicks = F.sum(F.greatest(F.col("clicks") - F.col("shows"), F.lit(0))).alias(
        "unshown_clicks"
    )
    per_app = (
        union_ad_events(ads)
        .filter(all_not_null("aid"))
        .groupBy("aid", "pkg")
        .agg(*sum_event_counts())
    )
    return play_features.join(
        per_app.groupBy("aid").agg(*sum_event_counts(), excess_clicks), "aid", "full"
    ).fillna(0)


def _compute_play_features(runs: DataFrame, rules: Rules) -> DataFrame:
    per_category = runs.groupBy("aid", "gp").agg(
        F.count_distinct(F.when(is_game(rules), F.col("pkgname"))).alias("games"),
        F.count("*").alias("runs"),
        F.min("dt").alias("first_day"),
        F.max("dt").alias("last_day"),
    )
    games = F.nullif("games", F.lit(0))
    entropy = F.log(F.sum(games)) - F.sum(games * F.log(games)) / F.sum(games)
    days = F.datediff(F.max("last_day"), F.min("first_day")) + 1
    return per_category.groupBy("aid").agg(
        F.sum("runs").alias("runs"),
        (F.sum("runs") / days).alias("runs_per_day"),
        F.exp(entropy).alias("tastes"),
    )


def _anomaly_signals() -> dict[str, Column]:
    return {
        # A single user plays a few game categories, while a shared id spans many.
        "shared": F.col("tastes"),
        "automated": F.log1p("runs_per_day"),
        # Some impressions are not logged, so tolerate more unmatched clicks as impressions grow.
        "click_spam": F.log1p(
            F.col("unshown_clicks") / F.sqrt(1 + F.col("shows") / 10)
        ),
    }


@model_job
def score_devices(
    behaviour: DataFrame, output_dir: str, threshold: float = 4.0
) -> ModelResult:
    """Compute a robust z-score for each device and anomaly signal.

    Returns:
        The input columns, one score per signal, their maximum as ``score``, an ``abnormal`` flag,
        and the ``reason`` for flagged devices. The report contains the estimated baselines.
    """
    behaviour = materialize(behaviour, "behaviour")
    signals = _anomaly_signals()
    quantiles = behaviour.agg(
        *(
            F.percentile_approx(signal, [0.5, TAIL_QUANTILE]).alias(name)
            for name, signal in signals.items()
        )
    ).first()
    baselines, scores = {}, {}
    for name, signal in signals.items():
        median, tail = quantiles[name] or (0.0, 0.0)
        spread = max((tail - median) / NormalDist().inv_cdf(TAIL_QUANTILE), MIN_SPREAD)
        baselines[name] = {"median": median, "spread": spread}
        scores[f"{name}_score"] = (signal - median) / spread
    score = F.col("score")
    reason = F.coalesce(
        *(F.when(F.col(f"{name}_score") == score, name) for name in signals)
    )
    scored = (
        behaviour.withColumns(scores)
        .withColumn("score", F.greatest(*scores))
        .withColumns(
            {
                "abnormal": score >= threshold,
                "reason": F.when(score >= threshold, reason),
            }
        )
    )
    return finalize_result(scored, baselines, output_dir)


def abnormal_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every device id for sharing, automation and click spam."""
    inputs = Inputs(spark, data_dir)
    behaviour = compute_device_features(inputs.runs, inputs.ads())
    return score_devices(behaviour, create_scratch_folder(spark, "model")).rows
