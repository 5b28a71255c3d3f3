"""Small input tables for the tests. All ids, names and corrupt values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coplay.sources.schemas import COLUMNS

LAST_DAY = date(2025, 3, 30)
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

SHARED_ID = "00000000-0000-0000-0000-000000000000"
EDGE_CASE_IDS = [None, "", " ", "null", "USER-1", "x" * 300]
EDGE_CASE_NAMES = [
    "",
    " ",
    "G1",
    "g1 ",
    "café",
    "café",
    "～",
    "\U0001f3ae",
    "n" * 2000,
]
EDGE_CASE_NAMES += ["a\x01b", "a\x02b", "\x03", "it's", 'a,"b"\tc', "../up", "007"]
VALID_UPTIMES = [
    "0",
    "-1",
    "+5",
    "0" * 30 + "7",
    "1741000000000",
    str(LARGEST),
    str(SMALLEST),
]
VALID_UPTIMES += [str(LARGEST - 1), str(SMALLEST + 1800)]
MALFORMED_UPTIMES = [
    "",
    "n/a",
    " 7 ",
    "7\n",
    "3.5",
    "1e3",
    "+",
    "--1",
    "٣",
    str(LARGEST + 1),
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "game",
    "game_",
    "Game_a",
    "x_game_a",
    " game_a",
    "game_益",
    "tool",
]
ARMS = ["treated"] * 5 + ["holdout"] * 2 + [None, "Holdout"]

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema))), schema
    )


def write_tables(folder, part: int = 0, **rows) -> str:
    """Write one Parquet part file per input table; omitted tables get an empty file."""
    for table, columns in COLUMNS.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
        )
        path = Path(folder, f"{table}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows.get(table, []), schema), path / f"part-{part}.parquet"
        )
    return str(folder)


def game(aid, pkgname, uptime, gp="game_puzzle", dt=LAST_DAY) -> tuple:
    """Build an ``app_runs`` row."""
    return aid, pkgname, None if uptime is None else str(uptime), gp, dt


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, extreme values and hot keys (a third of rows)."""
    rng = random.Random(seed)
    users = [f"user-{number}" for number in range(260)]
    games = [f"g{number}" for number in range(330)]

    def sample_app():
        candidates = [*games, *EDGE_CASE_NAMES * 6, None, None]
        return rng.choice(["g0", rng.choice(games), rng.choice(candidates)])

    def sample_user():
        return rng.choice(
            [SHARED_ID, rng.choice(users), rng.choice(users[:20] + EDGE_CASE_IDS)]
        )

    def sample_day(days):
        return LAST_DAY - timedelta(rng.randrange(days))

    def make_run(aid):
        typical_uptime = rng.choice(
            [0, 1, 1800, 1801, 3601, 9000, rng.randrange(-4000, 90000)]
        )
        edge_case = rng.choice([None, *VALID_UPTIMES, *MALFORMED_UPTIMES])
        category = rng.choice(["game_puzzle", "game_card", "game_rpg"])
        return game(
            aid,
            sample_app(),
            edge_case if rng.random() < 0.15 else typical_uptime,
            category,
            sample_day(34),
        )

    def make_event(pkg, days):
        day = sample_day(days)
        start = datetime(day.year, day.month, day.day)
        typical_ts = start + timedelta(
            minutes=30 * rng.randrange(-2, 12), microseconds=rng.randrange(2)
        )
        edge_cases = [
            None,
            datetime(1970, 1, 1),
            datetime(1969, 12, 31, 23, 30),
            start + timedelta(2),
        ]
        return (
            sample_user(),
            pkg,
            rng.choice(edge_cases) if rng.random() < 0.1 else typical_ts,
            day,
        )

    def add_duplicates(rows):
        late_duplicates = [
            (*row[:-1], min(row[-1] + timedelta(1), LAST_DAY))
            for row in rng.sample(rows, 30)
        ]
        return rows + rng.sample(rows, 30) + late_duplicates

    runs = [make_run(sample_user()) for _ in range(900)] + [
        make_run(rng.choice(users)) for _ in range(1500)
    ]
    runs += [
        (*make_run(sample_user())[:3], gp, sample_day(34))
        for gp in EDGE_CASE_CATEGORIES * 8
    ]
    runs = add_duplicates(runs)
    for size in (1, 24, 25, 26, 49, 50, 51, 99, 100, 101):
        runs += [make_run(f"exactly-{size}") for _ in range(size)]
    runs += [make_run(None) for _ in range(120)]
    runs += [game("loner", "only-itself", 5)] * 2 + [game("single", "isolated", 1)]
    runs += [
        game("faulty", None, 1),
        game("faulty", None, None),
        game("u", "a-tool", 1, "tool"),
    ]

    offers = [
        "g0",
        "g0",
        "g1",
        "g2",
        "g3",
        None,
        "only-itself",
        "isolated",
        "a-tool",
        "never-run",
    ]
    offers += EDGE_CASE_NAMES
    advertised = [*offers[:8] * 4, *EDGE_CASE_NAMES[:6], "ended"]
    installs = [make_event(sample_app(), 34) for _ in range(1200)]
    installs += [(SHARED_ID, *make_event(pkg, 34)[1:]) for pkg in games]
    return {
        "app_runs": runs,
        "device_installs": add_duplicates(installs),
        "ad_shows": add_duplicates(
            [make_event(rng.choice(advertised), 3) for _ in range(900)]
        ),
        "ad_clicks": add_duplicates(
            [make_event(rng.choice(advertised), 3) for _ in range(500)]
        ),
        "ad_installs": add_duplicates(
            [make_event(rng.choice(advertised), 3) for _ in range(200)]
        ),
        "offers": [(pkg,) for pkg in offers],
        "ad_test_groups": [
            (*make_event(rng.choice(advertised), 4), arm) for arm in ARMS * 100
        ],
    }
