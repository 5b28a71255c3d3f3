"""Column expressions for computing scores, waves and rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coplay.rules import WAVES


def activity_weight(run_count: Column) -> Column:
    """Return a per-user weight that down-weights run pairs from highly active users."""
    return F.try_divide(F.lit(1.0), F.log10(1 + run_count))


def proximity_weight(gap: Column) -> Column:
    """Return the time-decay weight of a run pair: 1 if simultaneous, decaying towards 0."""
    return 1 / (1 + gap)


def cosine(overlap: Column, size_a: Column, size_b: Column) -> Column:
    """Return cosine similarity: two items' overlap divided by the geometric mean of their sizes."""
    return overlap / F.sqrt(size_a.cast("double") * size_b)


def affinity_score(
    pair_sum: Column, popularity_a: Column, popularity_b: Column
) -> Column:
    """Return a pair's co-usage, normalised by both games' popularity, on a log10 scale."""
    return F.log10(cosine(pair_sum, popularity_a, popularity_b))


def to_linear_affinity(log_score: Column) -> Column:
    """Convert a log10 affinity score to the linear scale, where scores can be summed."""
    return F.pow(10.0, log_score)


def round_to_scaled_int(score: Column, digits: int) -> Column:
    """Round a score half up to ``digits`` decimals, as an integer scaled by ``10**digits``.

    Avoids Spark's ``round``, which converts every value through a decimal string.
    """
    return F.floor(score * 10.0**digits + 0.5)


def rounded_score_desc(score: Column, digits: int) -> Column:
    """Return a descending sort expression on the score rounded by :func:`round_to_scaled_int`."""
    return round_to_scaled_int(score, digits).desc()


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is 0."""
    return F.try_divide(numerator, denominator)


def assign_wave(rank: Column, waves: Sequence[int] = WAVES) -> Column:
    """Return the smallest wave cutoff that includes the rank, or null if none does."""
    return F.coalesce(*(F.when(rank <= wave, wave) for wave in sorted(waves)))


def argmax_by(value: Column, *sort_keys: Column) -> Column:
    """Aggregate to the non-null value with the highest sort keys; ties go to the smallest value."""
    order = [(-key).alias(f"merit{index}") for index, key in enumerate(sort_keys)]
    return F.min(F.when(value.isNotNull(), F.struct(*order, value.alias("value"))))[
        "value"
    ]
