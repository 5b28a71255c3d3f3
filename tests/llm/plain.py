"""Brute-force, pure-Python reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

from xxhash import xxh64_intdigest


def runs(positions) -> list[tuple[int, int]]:
    """Return the maximal half-open ranges of consecutive integers in a set."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def remove_repeated_spans(texts, size: int) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting all byte n-grams."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    results = []
    for text in texts:
        starts = {
            i for i in range(len(text) - size + 1) if counts[text[i : i + size]] > 1
        }
        removed = {
            i for start, stop in runs(starts) for i in range(start, stop - 1 + size)
        }
        results.append(
            (runs(removed), bytes(b for i, b in enumerate(text) if i not in removed))
        )
    return results


def contamination(texts, items, window: int = 10) -> list[tuple]:
    """Return each text's word count, matched spans, matched word count and matched item IDs."""

    def tokenize(text) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window, 0) + bool(words)):
            ngram_index[words[i : i + window]].add(
                "" if item_id is None else str(item_id)
            )
    results = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngram_index:
                    matched_positions.update(range(i, i + size))
                    matched_ids |= ngram_index[words[i : i + size]]
        results.append(
            (
                len(words),
                runs(matched_positions),
                len(matched_positions),
                sorted(matched_ids),
            )
        )
    return results


def simhash(text, width: int = 3) -> int:
    """Return a text's SimHash fingerprint as an unsigned integer."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width, 0) + bool(words))
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[i : i + width]), 42):064b}" for i in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def groups(nodes, edges) -> dict:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_groups(keys, max_distance: int = 3) -> dict:
    """Cluster 64-bit keys by Hamming distance using an all-pairs comparison."""
    pairs = combinations(set(keys), 2)
    return groups(
        keys,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )
