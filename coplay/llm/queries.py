"""Queries that run each operator on a full table in a data directory and hash large outputs.

Hashing makes the results cheap to store and to compare with an earlier run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.llm.decontamination import find_contamination
from coplay.llm.extraction import extract_main_text
from coplay.llm.neighbors import NeighborIndex
from coplay.llm.pieces import encode_pieces
from coplay.llm.plane_files import read_token_planes, write_token_planes
from coplay.llm.repeats import remove_repeats
from coplay.llm.simhash import near_duplicate_groups
from coplay.llm.spans import total_length
from coplay.llm.token_ids import TextEncoder, TokenStream
from coplay.llm.toxicity import THRESHOLD, is_held_out, score_toxicity, train_toxicity
from coplay.llm.vocabularies import resolve_vocabulary_path
from coplay.sources.workspace import create_scratch_folder

__all__ = [
    "benchmark_overlap",
    "nearest_embeddings",
    "page_main_text",
    "piece_round_trip",
    "repeated_passages",
    "simhash_groups",
    "token_plane_round_trip",
    "toxicity_scores",
]

# Tokenizer file names, relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256_of_list(col_name: str) -> Column:
    return F.sha2(F.array_join(F.col(col_name).cast("array<string>"), ","), 256)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(
        docs, resolve_vocabulary_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256_of_list("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and hash the remainder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = total_length(F.col("spans"))
    return remove_repeats(docs, min_bytes=200).select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256_of_list("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_plane_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's offset, length and checksum."""
    encoder = TextEncoder.from_file(
        spark, resolve_vocabulary_path(WORD_TOKENIZER), by_word=True
    )
    docs = read_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark, "token-planes")
    write_token_planes(docs, folder, TokenStream(end_id=1, encoder=encoder))
    tokens_df = read_token_planes(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbors of each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighborIndex.build(vectors, k=5).search(
        vectors.filter(F.col("vec_id") % 50 == 0)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
