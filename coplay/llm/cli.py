"""Prepare and audit training data. Tables are Parquet, and existing output is never overwritten."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from coplay.llm import chat, decontamination, queries, repeats, simhash, toxicity
from coplay.llm.flat_tokens import count_tokens, write_flat_tokens
from coplay.llm.plane_files import PlaneLayout, write_token_planes
from coplay.llm.token_ids import TextEncoder, TokenStream
from coplay.session import build_session


def _query(spark: SparkSession, args: Namespace) -> None:
    getattr(queries, args.command)(spark, args.input).write.parquet(args.output)


def _train_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Train and save a toxicity model, then print metrics on the held-out third of the labels."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    model = toxicity.train_toxicity(docs, labels.filter(~toxicity.is_held_out()))
    toxicity.save_toxicity_model(spark, model, args.output)
    print(
        json.dumps(
            toxicity.evaluate_toxicity(
                docs, labels.filter(toxicity.is_held_out()), model
            )
        )
    )


def _drop_toxic(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that a saved toxicity model classifies as toxic."""
    docs = spark.read.parquet(args.input)
    model = toxicity.load_toxicity_model(spark, args.model)
    toxicity.drop_toxic(docs, model, args.threshold).write.parquet(args.output)


def _drop_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    docs = spark.read.parquet(args.input)
    deduplicated = simhash.drop_near_duplicates(
        docs, args.shingle_words, args.max_distance
    )
    deduplicated.write.parquet(args.output)


def _cut_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove long duplicate substrings from the documents."""
    docs = spark.read.parquet(args.input)
    repeats.strip_repeated_text(docs, args.min_bytes).write.parquet(args.output)


def _drop_contaminated(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that have n-gram overlap with a benchmark."""
    docs = spark.read.parquet(args.input)
    benchmark = spark.read.parquet(args.benchmark)
    decontamination.drop_contaminated(docs, benchmark, args.window).write.parquet(
        args.output
    )


def _format_chat(spark: SparkSession, args: Namespace) -> None:
    """Convert conversation turns into formatted text, token ids and loss masks."""
    turns = spark.read.parquet(args.input)
    chat.format_conversations(turns, args.tokenizer, learnt=args.learnt).write.parquet(
        args.output
    )


def _write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write token files from the documents' token ids, or their text if a tokenizer is given."""
    encoder = TextEncoder.from_file(spark, args.tokenizer) if args.tokenizer else None
    docs = spark.read.parquet(args.input)
    stream = TokenStream(args.end_id, args.id_bytes, encoder)
    if args.layout == "flat":
        write_flat_tokens(docs, args.output, stream)
    else:
        write_token_planes(docs, args.output, stream, PlaneLayout(planes=args.layout))


def _count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Find document boundaries in flat token files and count the tokens per document."""
    count_tokens(spark, args.input, args.end_id, args.id_bytes).write.parquet(
        args.output
    )


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, setting ``job`` to the selected subcommand's handler."""
    parser = ArgumentParser(prog="coplay.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, summary: str | None = None
    ) -> ArgumentParser:
        summary = summary or job.__doc__
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "input", help="folder of the tables" if job is _query else "its path"
        )
        command.add_argument("output", help="a path that does not exist yet")
        command.set_defaults(job=job)
        return command

    command = add_command("train-toxicity", _train_toxicity)
    command.add_argument("--labels", required=True, help="table of doc_id and toxic")
    command = add_command("drop-toxic", _drop_toxic)
    command.add_argument("--model", required=True, help="output of train-toxicity")
    command.add_argument("--threshold", type=float, default=toxicity.THRESHOLD)
    command = add_command("drop-near-duplicates", _drop_near_duplicates)
    command.add_argument("--shingle-words", type=int, default=3)
    command.add_argument("--max-distance", type=int, default=3, help="in bits")
    command = add_command("cut-repeats", _cut_repeats)
    command.add_argument("--min-bytes", type=int, default=200)
    command = add_command("drop-contaminated", _drop_contaminated)
    command.add_argument("--benchmark", required=True, help="table of item_id and text")
    command.add_argument("--window", type=int, default=10, help="in words")
    command = add_command("format-chat", _format_chat)
    command.add_argument(
        "--tokenizer", required=True, help="tokenizer.json or .tiktoken file"
    )
    command.add_argument("--learnt", nargs="+", default=["assistant"], metavar="ROLE")
    write_command = add_command("write-tokens", _write_tokens)
    write_command.add_argument(
        "--tokenizer", help="tokenizer.json; without one, the column ids is used"
    )
    write_command.add_argument(
        "--layout", choices=["bytes", "bits", "flat"], default="bytes"
    )
    for command in (write_command, add_command("count-tokens", _count_tokens)):
        command.add_argument(
            "--end-id", type=int, required=True, help="follows every document"
        )
        command.add_argument("--id-bytes", type=int, choices=[1, 2, 4], default=2)
    for name in queries.__all__:
        add_command(name, _query, getattr(queries, name).__doc__)
    return parser.parse_args(argv)


def main() -> None:
    """Parse the arguments and run the selected command."""
    args = parse_args()
    args.job(build_session(f"coplay-{args.command}"), args)
