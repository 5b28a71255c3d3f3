"""Predict the next funnel step: a click after an impression, or an install after a click.

An example is a (user, app, load date) key with the earlier event. It is positive if the later event
has the same key. The model is trained on all dates but the last, which is held out for evaluation.
From that date the model sees only the examples' users and apps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.concurrency import run_concurrently
from coplay.functions.measures import safe_divide
from coplay.functions.nulls import all_not_null
from coplay.models import classifier
from coplay.models.features import (
    build_preference_profiles,
    history_features,
    preference_features,
    with_preference_counts,
    with_history_counts,
)
from coplay.models.outcome import ModelResult, finalize_result, model_job
from coplay.operators.audience import distinct_offers
from coplay.operators.days import days_before, get_load_dates, split_by_age
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)


def build_labelled_examples(attempts: DataFrame, successes: DataFrame) -> DataFrame:
    """Return each distinct non-null (``aid``, ``pkg``, ``dt``) attempt with its ``label``."""
    key_cols = ["aid", "pkg", "dt"]
    events = attempts.select(*key_cols, F.lit(False).alias("later")).union(
        successes.select(*key_cols, F.lit(True))
    )
    return (
        events.filter(all_not_null("aid", "pkg"))
        .groupBy(*key_cols)
        .agg(F.bool_or("later").alias("label"), F.bool_and("later").alias("stray"))
        .filter(~F.col("stray"))
        .drop("stray")
    )


@model_job
def predict_response(
    attempts: DataFrame,
    successes: DataFrame,
    runs: DataFrame,
    installs: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> ModelResult:
    """Train and save a model, then score the last day's examples with the saved model.

    Returns:
        ``aid``, ``pkg``, ``label`` and ``probability``. The report has log loss and AUC for the
        model and two baselines: the overall and per-app positive rates in the training data.
    """
    load_dates = get_load_dates(attempts)
    model_path = f"{output_dir}/model"
    holdout_date = max(load_dates, default=None)
    is_training = days_before(F.col("dt"), holdout_date) > 0

    def build_examples_with_history() -> tuple[DataFrame, dict[str, int]]:
        examples = materialize(build_labelled_examples(attempts, successes), "cases")
        metric_exprs = {
            "cases": F.count_if(is_training),
            "hits": F.count_if(is_training & F.col("label")),
        }
        return materialize_with_metrics(
            with_history_counts(examples, is_training), "records", **metric_exprs
        )

    def build_profiles() -> tuple[DataFrame, DataFrame]:
        advertised_apps = materialize(distinct_offers(attempts), "advertised")
        train_logs = (split_by_age(df, holdout_date, 1)[0] for df in (runs, installs))
        return build_preference_profiles(*train_logs, advertised_apps, rules)

    (examples, metrics), (user_profiles, app_profiles) = run_concurrently(
        runs.sparkSession, build_examples_with_history, build_profiles
    )
    history_days = len(load_dates) - 1 - is_training.cast("int")
    features = history_features(
        (metrics["hits"] + 1) / (metrics["cases"] + 2), history_days
    )
    features |= preference_features()
    overall_rate = F.lit(
        metrics["hits"] / metrics["cases"] if metrics["cases"] else 0.5
    )
    app_rate = F.coalesce(safe_divide("app_hits", "app_cases"), overall_rate)
    baselines = {"overall_share": overall_rate, "app_share": app_rate}
    features_df = materialize(
        with_preference_counts(examples, user_profiles, app_profiles)
        .withColumns(features | baselines)
        .select("aid", "pkg", "dt", "label", *features, *baselines),
        "features",
    )
    classifier.train(features_df.filter(is_training), list(features), model_path)
    scored = classifier.predict(
        features_df.filter(~is_training), list(features), model_path
    )
    scored = materialize(scored.drop("dt", *features), "scored")
    predictions = scored.withColumnRenamed("probability", "model")
    report = classifier.evaluate_predictions(predictions, ["model", *baselines])
    return finalize_result(scored.drop(*baselines), report, output_dir)


def _predict_funnel_step(
    spark: SparkSession, data_dir: str, attempt_event: str, success_event: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    output_dir = create_scratch_folder(spark, "model")
    ad_logs = inputs.ads(attempt_event, success_event).values()
    return predict_response(*ad_logs, inputs.runs, inputs.installs, output_dir).rows


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict click probability after an impression, from the user's apps and response history."""
    return _predict_funnel_step(spark, data_dir, "show", "click").withColumnRenamed(
        "label", "clicked"
    )


def conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a user who clicked an ad installs the app."""
    return _predict_funnel_step(spark, data_dir, "click", "install").withColumnRenamed(
        "label", "installed"
    )
