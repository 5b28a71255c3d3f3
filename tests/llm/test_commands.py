"""Tests for CLI commands, chained through their output paths. Inline texts are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coplay.llm.cli import parse_args
from coplay.llm.plane_files import read_token_planes
from coplay.llm.toxicity import is_held_out
from coplay.llm.vocabularies import resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.tables import generate_text


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that runs a CLI command on an input path and returns the output path."""

    def run_command(name, input_path, *options):
        args = parse_args([name, input_path, str(tmp_path / name), *map(str, options)])
        args.job(spark, args)
        return args.output

    return run_command


@pytest.fixture
def written(tmp_path):
    """Provide a function that writes columns to a Parquet file and returns its path."""

    def write_parquet(**columns):
        path = str(tmp_path / "-".join(columns))
        pq.write_table(pa.table(columns), path)
        return path

    return write_parquet


def test_saved_toxicity_model_matches_training_report(spark, command, medium, capsys):
    docs_path = f"{medium}/documents.parquet"
    labels_path = f"{medium}/labels.parquet"
    model_path = command("train-toxicity", docs_path, "--labels", labels_path)
    report = json.loads(capsys.readouterr().out)
    filtered_df = spark.read.parquet(
        command("drop-toxic", docs_path, "--model", model_path)
    )
    held_out_df = spark.read.parquet(labels_path).filter(is_held_out())
    labels, dropped_labels = (
        [row.toxic for row in df.collect()]
        for df in (held_out_df, held_out_df.join(filtered_df, "doc_id", "left_anti"))
    )
    assert (report["toxic"], report["clean"]) == (labels.count(1), labels.count(0))
    assert (report["caught"], report["false_alarms"]) == (
        dropped_labels.count(1),
        dropped_labels.count(0),
    )
    assert report["caught"] > 0.7 * report["toxic"]


def test_chained_commands_deduplicate_and_decontaminate(spark, command, written):
    text_a, text_b, text_c, contaminated = (
        generate_text(200, seed) for seed in range(4)
    )
    texts = [
        text_a,
        text_a,
        f"{text_b}#{'=' * 150}",
        f"{text_c}%{'=' * 150}",
        contaminated,
    ]
    docs_path = command("drop-near-duplicates", written(doc_id=range(5), text=texts))
    docs_path = command("cut-repeats", docs_path, "--min-bytes", 150)
    benchmark_path = written(
        item_id=["q"], text=[" ".join(contaminated.split()[50:70])]
    )
    docs_path = command("drop-contaminated", docs_path, "--benchmark", benchmark_path)
    assert_same_rows(
        spark.read.parquet(docs_path),
        [(0, text_a), (2, f"{text_b}#"), (3, f"{text_c}%")],
    )


def test_loss_mask_covers_only_selected_roles(spark, command, written):
    turns_path = written(
        conv_id=[1, 1], turn=[0, 1], role=["user", "bot"], text=["hello", "yes"]
    )
    options = (
        "--tokenizer",
        resolve_vocabulary_path("byte_bpe_50k.tiktoken"),
        "--learnt",
        "bot",
    )
    [row] = spark.read.parquet(command("format-chat", turns_path, *options)).collect()
    assert row.loss_mask == [False] * 8 + [True, False]


def test_flat_layout_counts_tokens_and_rejects_overwrite(spark, command, written):
    docs_path = written(doc_id=[1, 2], ids=[[5, 6, 7], []])
    flat_path = command("write-tokens", docs_path, "--end-id", 2, "--layout", "flat")
    counts_df = spark.read.parquet(command("count-tokens", flat_path, "--end-id", 2))
    assert_same_rows(counts_df.select("ordinal", "n_tokens"), [(0, 3), (1, 0)])
    with pytest.raises(FileExistsError):
        command("write-tokens", docs_path, "--end-id", 2)


def test_write_tokens_encodes_text_as_bit_planes(spark, command, written):
    options = (
        "--tokenizer",
        resolve_vocabulary_path("byte_bpe_50k.json"),
        "--layout",
        "bits",
    )
    path = command(
        "write-tokens", written(doc_id=[4], text=["!"]), "--end-id", 50256, *options
    )
    assert_same_rows(
        read_token_planes(spark, path).select("doc_id", "ids"), [(4, [0, 50256])]
    )


def test_query_runs_as_command(spark, command, small):
    articles_df = spark.read.parquet(command("page_main_text", small))
    assert articles_df.count() == len(pq.read_table(f"{small}/pages.parquet"))
