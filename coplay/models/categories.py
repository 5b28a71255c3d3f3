"""Infer missing app categories so that the game filter does not drop unlabelled apps.

Each user has one vote, split across the categories of their labelled apps, and an app is assigned
the category with the most votes from its users. This avoids generating app pairs, and a shared id
with thousands of apps carries the same weight as any other user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coplay.functions.measures import argmax_by
from coplay.functions.nulls import all_not_null
from coplay.models.outcome import ModelResult, finalize_result, model_job
from coplay.operators.categories import get_primary_categories
from coplay.operators.skew import per_key
from coplay.operators.tiles import assign_join_tiles
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize, create_scratch_folder

# Approximate rows per side of each tile when joining a hot id's apps to its categories.
TILE_ROWS = 256


def predict_categories_by_vote(
    user_apps: DataFrame, labels: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``pkgname`` and ``predicted_gp`` for targets that share a user with a labelled app.

    Args:
        user_apps: Distinct ``aid`` and ``pkgname`` pairs.
        labels: ``pkgname`` and ``gp`` of the training apps.
        targets: ``pkgname`` of the apps to predict.
    """
    vote = F.col("count") / F.sum("count").over(Window.partitionBy("aid"))
    user_votes = (
        user_apps.join(labels, "pkgname")
        .groupBy("aid", "gp")
        .count()
        .withColumn("vote", vote)
    )
    user_votes = materialize(user_votes.drop("count"), "ballots")

    def join_votes(apps: DataFrame, hot: bool) -> DataFrame:
        if hot:
            apps, tiled_votes = assign_join_tiles(apps, user_votes, ["aid"], TILE_ROWS)
            return apps.join(tiled_votes, "tile").drop("tile")
        return apps.join(user_votes, "aid").drop("aid")

    target_usage = materialize(
        user_apps.join(targets, "pkgname", "left_semi"), "undecided"
    )
    return (
        per_key(target_usage, ["aid"], join_votes, fan_out=16)
        .groupBy("pkgname", "gp")
        .agg(F.round(F.sum("vote"), 9).alias("votes"))
        .groupBy("pkgname")
        .agg(argmax_by(F.col("gp"), F.col("votes")).alias("predicted_gp"))
    )


@model_job
def infer_categories(
    runs: DataFrame, output_dir: str, min_users: int = 5
) -> ModelResult:
    """Predict categories for unlabelled and held-out apps with at least ``min_users`` users.

    About a fifth of the labelled apps, those whose name length is a multiple of five, are held
    out for evaluation. The report contains the holdout accuracy of the model and of a
    majority-class baseline.

    Returns:
        ``pkgname``, ``known_gp`` and ``predicted_gp``.
    """
    valid_runs = runs.filter(all_not_null("aid", "pkgname"))
    user_apps = materialize(valid_runs.select("aid", "pkgname").distinct(), "used")
    known_gp = F.col("known_gp")
    apps = materialize(
        user_apps.groupBy("pkgname")
        .count()
        .filter(F.col("count") >= min_users)
        .join(
            get_primary_categories(runs).toDF("pkgname", "known_gp"), "pkgname", "left"
        ),
        "apps",
    )
    is_target = known_gp.isNull() | (F.length("pkgname") % 5 == 0)
    targets = apps.filter(is_target)
    labels = apps.filter(~is_target).select("pkgname", known_gp.alias("gp"))
    majority_class = labels.groupBy("gp").count().orderBy(F.desc("count"), "gp").first()
    baseline = F.lit(majority_class and majority_class.gp).cast("string")
    predictions = materialize(
        targets.join(
            predict_categories_by_vote(user_apps, labels, targets), "pkgname", "left"
        ).select(
            "pkgname",
            known_gp,
            F.coalesce("predicted_gp", baseline).alias("predicted_gp"),
        ),
        "predicted",
    )
    report = predictions.filter(known_gp.isNotNull()).agg(
        F.count("*").alias("held_out"),
        F.avg((known_gp == F.col("predicted_gp")).cast("int")).alias("model_accuracy"),
        F.avg((known_gp == baseline).cast("int")).alias("commonest_accuracy"),
    )
    return finalize_result(predictions, report.first().asDict(), output_dir)


def app_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer categories from co-usage for unlabelled apps and a held-out test set."""
    runs = Inputs(spark, data_dir, dated=False).runs
    return infer_categories(runs, create_scratch_folder(spark, "model")).rows
