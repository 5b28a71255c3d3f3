"""Train a toxicity classifier on a bounded sample of labelled documents and score the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.llm.batches import Columns, release_memory, with_batch_columns
from coplay.llm.columns import with_join_hint, text_col, unique_column_name
from coplay.llm.toxicity_model import ToxicityConfig, ToxicityModel
from coplay.sources import files
from coplay.sources.workspace import materialize, scratch_scope

# Documents scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.7


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic one-third holdout set for evaluation."""
    return (F.crc32(F.col(id_col).cast("string")) % 3).eqNullSafe(1)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    bytes_per_class: int = 16 * 2**20,
    bytes_per_text: int = 2**18,
    config: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Fit a model to the ``text`` of documents whose ``doc_id`` has a 0/1 ``toxic`` in ``labels``.

    Each class's sample is capped by ``rows_per_class`` and ``bytes_per_class``, and texts longer
    than ``bytes_per_text`` are excluded. Sampling is based on a hash of the ids, so it is
    independent of row order. Null ids and labels other than 0 or 1 are ignored, and an id with both
    labels is treated as toxic. A model trained without both classes flags nothing as toxic.
    """
    valid_labels = _clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    ids_by_class = (
        valid_labels.filter(F.col("toxic") == label).sort(F.xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_ids = DataFrame.union(*(ids.limit(rows_per_class) for ids in ids_by_class))
    candidates = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    candidates = candidates.withColumns(
        {"text": text_col(), "draw": F.xxhash64("doc_id", "text")}
    )
    candidates = candidates.withColumn("size", F.octet_length("text"))
    candidates = candidates.filter(
        F.col("size") <= min(bytes_per_text, bytes_per_class)
    )
    with scratch_scope():
        candidates = materialize(candidates.dropDuplicates(["draw"]), "labelled")
        clean_texts, toxic_texts = (
            _sample_texts(
                candidates.filter(F.col("toxic") == label),
                rows_per_class,
                bytes_per_class,
            )
            for label in (0, 1)
        )
    is_toxic = np.repeat([0, 1], [len(clean_texts), len(toxic_texts)])
    model = ToxicityModel.fit(
        pa.concat_arrays([clean_texts, toxic_texts]), is_toxic, config
    )
    release_memory()
    return model


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "toxic IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _sample_texts(candidates: DataFrame, max_rows: int, max_bytes: int) -> pa.Array:
    """Collect texts in ascending order of the ``draw`` hash, up to the row and byte limits."""
    sizes = candidates.select("draw", "size").sort("draw").limit(max_rows).toArrow()
    count = np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_bytes, "right")
    cutoff_hash = sizes["draw"][count - 1].as_py() if count else None
    sample = candidates.filter(F.col("draw") <= F.lit(cutoff_hash))
    return (
        sample.select("draw", "text").toArrow().sort_by("draw")["text"].combine_chunks()
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a model to a new file so that later loads of a corpus are scored consistently."""
    parent_dir, _, filename = files.qualify_path(spark, path).rpartition("/")
    files.publish_bytes(spark, parent_dir, filename, model.to_bytes())


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model saved by :func:`save_toxicity_model`."""
    return ToxicityModel.from_bytes(files.read_bytes(spark, path))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability (0 to 1) that ``text`` is toxic.

    The score is the maximum over all overlapping windows of the full text. Text that is null or has
    no words scores 0. All rows and other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {output_col: broadcast_model.value.score(batch["text"])}

    return with_batch_columns(
        docs, score_batch, f"{output_col} double", text=text_col()
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with only their original columns."""
    score_col = unique_column_name(docs, "_score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def evaluate_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
) -> dict[str, int]:
    """Count rows labelled ``toxic`` and ``clean``, along with true and false positives.

    True positives are reported as ``caught`` and false positives as ``false_alarms``. Labels are
    handled as in :func:`train_toxicity`.
    """
    is_toxic = F.col("toxic") == 1
    is_flagged = F.col("score") >= threshold
    conditions = {"toxic": is_toxic, "caught": is_toxic & is_flagged}
    conditions |= {"clean": ~is_toxic, "false_alarms": ~is_toxic & is_flagged}
    with scratch_scope():
        valid_labels = with_join_hint(materialize(_clean_labels(labels), "labels"))
        scored = score_toxicity(
            docs.select("doc_id", "text").join(valid_labels, "doc_id"), model
        )
        counts = scored.agg(
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        )
        return counts.first().asDict()
