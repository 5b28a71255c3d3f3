"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

    python corpus_pipeline.py DATA_DIR OUTPUT [--stages FOLDER]

DATA_DIR contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage takes
the Spark session, the previous stage's output, and that directory. All but the last preserve their
input columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.llm.decontamination import drop_contaminated
from coplay.llm.pieces import encode_pieces
from coplay.llm.queries import PIECE_MODEL, read_table
from coplay.llm.repeats import strip_repeated_text
from coplay.llm.simhash import drop_near_duplicates
from coplay.llm.stages import run_with_checkpoints
from coplay.llm.toxicity import drop_toxic, is_held_out, train_toxicity
from coplay.llm.vocabularies import resolve_vocabulary_path
from coplay.session import build_session
from coplay.sources.workspace import materialize, scratch_scope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Documents with no words are kept.

    Training uses the labelled documents in ``sf_dir``, so ``docs`` needs no labels or original IDs.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs, train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the lowest ID) per cluster of near-duplicates or of texts with no words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and update ``n_chars``. Rows left empty are kept."""
    deduped = strip_repeated_text(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the SentencePiece ``ids``, ``n_tokens`` and the ``lossless`` round-trip flag.

    The decoded text is dropped, along with any input column named ``decoded``.
    """
    encoded = encode_pieces(docs, resolve_vocabulary_path(PIECE_MODEL), round_trip=True)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    metrics = {"n_tokens": F.size("ids").cast("bigint"), "lossless": is_lossless}
    return encoded.withColumns(metrics).drop("decoded")


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", filter_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        # Once a stage is written, delete its intermediate tables and the previous stage's output.
        with scratch_scope() as retain:
            return retain(
                materialize(stage(spark, run_stages(num_stages - 1), sf_dir), name)
            )

    return run_stages(len(STAGES))


def resume(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but skip stages already checkpointed in ``folder``.

    The final stage is not checkpointed, since the caller writes its result.
    """
    *upstream_stages, (_, final_stage) = STAGES
    sources = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    docs = run_with_checkpoints(
        read_table(spark, sf_dir, "documents"), upstream_stages, sf_dir, sources, folder
    )
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder of the documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--stages", metavar="FOLDER", help="keep finished stages here, to resume"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    encoded = (
        resume(spark, args.input, args.stages)
        if args.stages
        else run(spark, args.input)
    )
    encoded.write.parquet(args.output)


if __name__ == "__main__":
    main()
