"""The command line. Arguments are checked before Spark starts, so a usage error writes nothing."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial
from inspect import signature

from pyspark.sql import SparkSession

from coplay.jobs import BATCH_JOBS, LIST_JOBS, STREAM_JOBS, Run
from coplay.operators.rates import RATES
from coplay.plans.ranking.job import run_ranking_job_from_table, run_ranking_job
from coplay.plans.targeting.job import run_targeting_job
from coplay.plans.targeting.reports import build_report_from_tables
from coplay.plans.targeting.waves import TABLE_PREFIX, build_waves
from coplay.queries import QUERIES
from coplay.rules import SELF_PAIR_COPIES, WAVES, Rules
from coplay.session import build_session
from coplay.sources.catalog import read_catalog_table
from coplay.sources.inputs import AD_TABLES, Inputs
from coplay.sources.outputs import check_paths_disjoint, replace_table
from coplay.sources.schemas import InputError

Command = Callable[[SparkSession, Namespace], None]

_REPORT_TABLES = ("offers", *AD_TABLES.values())


def _rank(spark: SparkSession, args: Namespace) -> None:
    options = {"rules": args.rules, "strict": args.strict, "cache": args.cache}
    if args.table:
        run = run_ranking_job_from_table(spark, args.input, args.output, **options)
    else:
        run = run_ranking_job(spark, args.input, args.output, **options)
    print(f"contributing row pairs: {run.row_pairs}")
    print(f"malformed uptimes: {run.malformed_uptimes}")


def _waves(spark: SparkSession, args: Namespace) -> None:
    installs = read_catalog_table(spark, args.device_installs, "device_installs")
    offers = read_catalog_table(spark, args.offers, "offers")
    build_waves(args.input, installs, offers, args.output, args.waves, args.prefix)


def _rates(spark: SparkSession, args: Namespace) -> None:
    names = {table: getattr(args, table) for table in _REPORT_TABLES}
    replace_table(
        build_report_from_tables(spark, args.rate, names, args.audience), args.output
    )


def _target(spark: SparkSession, args: Namespace) -> None:
    run = run_targeting_job(spark, args.input, args.output, args.rules, args.prefix)
    print(f"written: {', '.join(run.written) or 'nothing, all outputs are up to date'}")


def _query(spark: SparkSession, args: Namespace) -> None:
    check_paths_disjoint(spark, args.input, args.output)
    query = QUERIES[args.name]
    if args.ranking:
        if "ranking" not in signature(query).parameters:
            raise InputError(f"{args.name} cannot start from a written ranking")
        check_paths_disjoint(spark, args.ranking, args.output)
        query = partial(query, ranking=args.ranking)
    replace_table(query(spark, args.input), args.output, file_format=args.format)


def _job(job: Callable[[Run], None], spark: SparkSession, args: Namespace) -> None:
    check_paths_disjoint(spark, args.input, args.output)
    inputs = Inputs(spark, args.input, files_per_batch=args.files_per_batch)
    job(Run(inputs, args.output, args.rules, args.interval, args.ranking))


def _add_path_args(
    parser: ArgumentParser, source: str = "folder of the input tables"
) -> None:
    parser.add_argument("input", help=source)
    parser.add_argument("output", help="folder to write to")


def _add_rule_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("rules of the ranking")
    group.add_argument(
        "--category-prefix", help="categories that start with this are games"
    )
    group.add_argument("--category-pattern", help="a regular expression to use instead")
    group.add_argument(
        "--min-runs", type=int, help="fewest game runs of a user who forms pairs"
    )
    group.add_argument(
        "--max-runs", type=int, help="users with this many game runs form no pairs"
    )
    group.add_argument(
        "--self-pairs", choices=SELF_PAIR_COPIES, help="how a game lists itself"
    )
    group.add_argument(
        "--rank-digits", type=int, help="decimals of the score that decide a rank"
    )


def _add_table_args(parser: ArgumentParser, tables: Sequence[str]) -> None:
    for table in tables:
        option = f"--{table.replace('_', '-')}"
        parser.add_argument(
            option, default=table, metavar="TABLE", help="its name in the catalog"
        )


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="coplay", description="Related games and the audiences they seed."
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as catalog"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, command: Command, summary: str) -> ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    rank = add("rank", _rank, "Write the ranking of every game's related games.")
    _add_path_args(rank, "ORC or Parquet folder of app runs")
    rank.add_argument(
        "--strict", action="store_true", help="stop on a malformed uptime"
    )
    rank.add_argument(
        "--table", action="store_true", help="the input is a table of the catalog"
    )
    rank.add_argument(
        "--cache", action="store_true", help="read slow storage only once"
    )
    _add_rule_args(rank)

    waves = add(
        "waves", _waves, "Write the audience tables from a ranking and catalog tables."
    )
    _add_path_args(waves, "folder of a written ranking")
    waves.add_argument(
        "--waves", type=int, nargs="+", default=WAVES, help="the rank cuts"
    )
    _add_table_args(waves, ("device_installs", "offers"))

    rates = add(
        "rates",
        _rates,
        "Write a report of click or conversion rates from catalog tables.",
    )
    rates.add_argument("rate", choices=RATES)
    rates.add_argument("output", help="folder to write to")
    rates.add_argument(
        "--audience", metavar="TABLE", help="count only the users of this table"
    )
    _add_table_args(rates, _REPORT_TABLES)

    target = add(
        "target", _target, "Write ranking, audiences and rates, or resume doing so."
    )
    _add_path_args(target)
    _add_rule_args(target)
    for naming in (waves, target):
        naming.add_argument(
            "--prefix", default=TABLE_PREFIX, help="start of the new table names"
        )

    query = add("query", _query, "Write the result of one of the named queries.")
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    _add_path_args(query)
    query.add_argument("--format", choices=("orc", "parquet"), default="orc")
    query.add_argument("--ranking", help="a written ranking to use instead of the runs")

    for job in (*BATCH_JOBS, *STREAM_JOBS):
        subparser = add(job.__name__.replace("_", "-"), partial(_job, job), job.__doc__)
        _add_path_args(subparser)
        subparser.set_defaults(interval=None, files_per_batch=None, ranking=None)
        if job in LIST_JOBS:
            subparser.add_argument(
                "--ranking", help="a written ranking to use instead of the runs"
            )
        if job in STREAM_JOBS:
            subparser.add_argument(
                "--interval", help='keep running, with batches every "1 minute"'
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="most new files per batch"
            )
        _add_rule_args(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Returns 1 if the input is refused; a usage error exits with 2."""
    parser = build_parser()
    args = parser.parse_args(argv)
    given = {rule.name: getattr(args, rule.name, None) for rule in fields(Rules)}
    try:
        args.rules = Rules(
            **{name: value for name, value in given.items() if value is not None}
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("coplay").setLevel(logging.INFO)
    spark = build_session(
        settings={"spark.sql.catalogImplementation": "hive"} if args.hive else {}
    )
    try:
        args.command(spark, args)
    except InputError as error:
        print(f"coplay: {error}", file=sys.stderr)
        return 1
    return 0
