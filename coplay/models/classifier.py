"""Logistic regression on a few dense features, with exact evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.measures import safe_divide
from coplay.operators.ordering import with_running_aggregates
from coplay.sources.outputs import literal_rows

# Probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-6


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(
        F.array(*(F.zeroifnull(name).cast("double") for name in feature_cols))
    )


def _clip_probability(probability: Column) -> Column:
    return F.greatest(
        F.lit(PROBABILITY_EPSILON), F.least(F.lit(1 - PROBABILITY_EPSILON), probability)
    )


def train(df: DataFrame, feature_cols: Sequence[str], model_path: str) -> None:
    """Fit and save a model that predicts the boolean ``label``. Null features are treated as 0.

    One all-zero example per class is added as a prior, which keeps the fit finite when the input
    is empty or contains only one class.
    """
    prior = literal_rows(df.sparkSession, [(True,), (False,)], "label boolean")
    examples = df.unionByName(prior, allowMissingColumns=True).select(
        _assemble_features(feature_cols).alias("features"),
        F.col("label").cast("double"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)
    model.write().overwrite().save(model_path)


def predict(df: DataFrame, feature_cols: Sequence[str], model_path: str) -> DataFrame:
    """Add a ``probability`` column using the model saved at ``model_path``."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        df.withColumn("features", _assemble_features(feature_cols))
    )
    probability = _clip_probability(vector_to_array("probability")[1])
    return scored.select(*df.columns, probability.alias("probability"))


def evaluate_predictions(
    df: DataFrame, score_cols: Sequence[str]
) -> dict[str, dict[str, float | None]]:
    """Compute ``log_loss`` and ``auc`` (ties count half) per probability column against ``label``."""
    score = F.col("score")
    positives = F.col("hits")
    negatives = F.col("misses")
    score_counts = (
        df.unpivot("label", list(score_cols), "predictor", "score")
        .groupBy("predictor", score)
        .agg(
            F.count_if("label").alias("hits"),
            F.count_if(~F.col("label")).alias("misses"),
        )
    )
    loss = -positives * F.log(_clip_probability(score)) - negatives * F.log(
        1 - _clip_probability(score)
    )
    concordant_pairs = F.sum(positives * (F.col("misses_so_far") - negatives / 2))
    metrics = (
        with_running_aggregates(
            score_counts, ["predictor"], [score], sums={"misses_so_far": negatives}
        )
        .groupBy("predictor")
        .agg(
            (F.sum(loss) / F.sum(positives + negatives)).alias("log_loss"),
            safe_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )
    return {
        row.predictor: {"log_loss": row.log_loss, "auc": row.auc}
        for row in metrics.collect()
    }
