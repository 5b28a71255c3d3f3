"""Edge case tests for column expressions."""

from pyspark.sql import functions as F

from coplay.functions.exact_sum import combine_limbs, split_into_limbs
from coplay.functions.measures import argmax_by, safe_divide, assign_wave
from coplay.functions.uptime import is_malformed, parse_uptime, uptime_gap
from tests.tables import LARGEST, MALFORMED_UPTIMES, SMALLEST, VALID_UPTIMES, make_df


def test_parse_uptime_accepts_only_signed_64_bit_ascii_integers(spark):
    texts = [None, *VALID_UPTIMES, *MALFORMED_UPTIMES]
    raw = F.col("raw")
    parsed_df = make_df(spark, zip(texts), "raw string").select(
        raw, parse_uptime(raw), is_malformed(raw)
    )
    for text, parsed, malformed in parsed_df.collect():
        assert parsed == (int(text) if text in VALID_UPTIMES else None)
        assert malformed == (text in MALFORMED_UPTIMES)


def test_uptime_gap_avoids_overflow_and_precision_loss(spark):
    uptimes = [SMALLEST, SMALLEST + 1, -1, 0, 1, LARGEST - 1, LARGEST]
    pairs = make_df(
        spark, [(a, b) for a in uptimes for b in uptimes], "a bigint, b bigint"
    )
    for a, b, gap in pairs.select("*", uptime_gap(F.col("a"), F.col("b"))).collect():
        assert gap == float(abs(a - b))


def test_assign_wave_returns_smallest_wave_containing_rank(spark):
    ranks = make_df(spark, zip([1, 20, 21, 40, 41, 100, 200, 201, None]), "rn int")
    waves = [row[0] for row in ranks.select(assign_wave(F.col("rn"))).collect()]
    assert waves == [20, 20, 40, 40, 100, 100, 200, None, None]


def test_safe_divide_returns_null_for_zero_denominator(spark):
    counts = make_df(spark, [(1, 4), (0, 4), (1, 0), (None, 4)], "a bigint, b bigint")
    assert [row[0] for row in counts.select(safe_divide("a", "b")).collect()] == [
        0.25,
        0.0,
        None,
        None,
    ]


def test_argmax_by_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    votes = make_df(
        spark, [(None, 9), ("c", 2), ("b", 2), ("a", 1)], "name string, votes int"
    )
    assert votes.agg(argmax_by(F.col("name"), F.col("votes"))).first()[0] == "b"


def test_exact_sum_avoids_catastrophic_cancellation(spark):
    tiny_term = 3.3e-20
    rows = [(1, 2.09), (1, tiny_term), (1, 0.7), (-1, 2.09), (-1, 0.7)]
    terms = make_df(spark, rows, "sign int, term double")
    total = combine_limbs(
        [F.sum(F.col("sign") * limb) for limb in split_into_limbs(F.col("term"))]
    )
    assert terms.agg(total).first()[0] == tiny_term
