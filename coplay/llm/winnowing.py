"""Winnowing: content-defined fingerprint selection (Schleimer, Wilkerson and Aiken, 2003).

Each sliding window selects its minimum-hash k-gram, taking the leftmost on ties. Identical windows
select the same k-gram regardless of position, and adjacent windows usually share a selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Windows per chunk, sized so that the working arrays fit in the CPU cache.
_CHUNK = 2**15


class SelectedNgrams(NamedTuple):
    """Selected k-grams in order. All positions are relative to the start of the first text.

    The k-gram at ``position`` in ``text`` is selected by the windows that start in the half-open
    range [``first``, ``stop``).
    """

    text: np.ndarray
    position: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the offsets at which to merge spans, doubling their length up to ``width``."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def hash_ngrams(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of length ``gram``."""
    hashes = symbols.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(gram)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
            + hashes[step:]
        )
    return hashes * np.uint64(_HASH_MULTIPLIER)


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> SelectedNgrams:
    """Select a k-gram from each window of ``window`` symbols that lies within a single text."""
    window_starts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    position_mask = np.uint64(2 ** (_CHUNK + window).bit_length() - 1)
    for base in range(0, len(symbols) - window + 1, _CHUNK):
        hashes = hash_ngrams(symbols[base : base + _CHUNK + window - 1], gram)
        # Pack the position into the low bits so that the minimum also gives the argmin.
        min_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window - gram + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        changes = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
        changes[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(min_hashes)]))]
            - base
        ] = True
        window_starts.append(base + np.flatnonzero(changes))
        positions.append(base + (min_hashes[changes] & position_mask).astype(np.int64))

    start = np.concatenate(window_starts)
    position = np.concatenate(positions)
    text_ids = np.searchsorted(offsets, start, "right") - 1
    limit = offsets[text_ids + 1] - window + 1
    selected = np.flatnonzero(start < limit)
    selected = selected[np.diff(position[selected], prepend=-1) != 0]
    stop = np.minimum(np.append(start[selected], len(symbols))[1:], limit[selected])
    return SelectedNgrams(text_ids[selected], position[selected], start[selected], stop)
