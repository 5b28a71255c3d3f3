"""Fixed-point sums that support exact retraction of terms.

Pair contributions span twenty orders of magnitude. Subtracting a large one from a floating-point
sum would leave a rounding error larger than the remaining small terms. Each term is therefore
split into 20-bit integer limbs, which are summed separately. Six limbs represent the smallest
contribution at full precision, and a bigint can sum a trillion values per limb without overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_LIMBS = 6
_LIMB_BITS = 20
_BASE, _MASK = 2.0**_LIMB_BITS, 2**_LIMB_BITS - 1


def split_into_limbs(term: Column) -> list[Column]:
    """Split a double in [0, 8) into bigint limbs. Negate every limb to retract the term."""
    scaled = term * _BASE**3
    upper = scaled.cast("bigint")
    lower = ((scaled - upper) * _BASE**3).cast("bigint")
    return [*_split_bigint(upper), *_split_bigint(lower)]


def _split_bigint(value: Column) -> list[Column]:
    shifted = F.shiftright(value, _LIMB_BITS)
    return [
        F.shiftright(shifted, _LIMB_BITS),
        shifted.bitwiseAND(_MASK),
        value.bitwiseAND(_MASK),
    ]


def combine_limbs(limbs: Sequence[Column]) -> Column:
    """Combine summed limbs back into a double."""
    total = F.lit(0.0)
    for limb in reversed(limbs):
        total = (total + limb) / _BASE
    return total
