"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template occur equally often on any given page, so tokens are
grouped by their occurrence vector over the host's pages. A class of multiple frequent tokens is
*valid* if they always appear in the same order and do not interleave with a larger class. Valid
classes nest, each in a gap between two tokens of its parent. These gaps are the content slots.

All counts are partially aggregated before the shuffle, so any amount of host skew is tolerated.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.llm.batches import Columns, map_batches
from coplay.llm.columns import with_join_hint, text_col
from coplay.llm.markup import read_page
from coplay.sources.workspace import leaves_only_result, materialize

# Minimum fraction of a class's pages where it must be ordered and nested. Allows for malformed pages.
MIN_AGREEMENT = 0.9

# ``tokens`` is in page order. ``counts`` has one entry per distinct token, with its frequency and,
# for start tags, the number of prose characters directly inside those elements.
_PAGE_SCHEMA = """host string, tokens array<bigint>,
    counts array<struct<token: bigint, count: int, is_text: boolean, chars: bigint>>"""
_PLACEMENT_SCHEMA = (
    "host string, class bigint, tokens array<bigint>, parent bigint, slot int"
)


def extract_host(url_col: str = "url") -> Column:
    """Extract the lowercase host from a URL with or without a scheme, or null if it has no host."""
    pattern = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.nullif(F.lower(F.regexp_extract(text_col(url_col), pattern, 1)), F.lit(""))


@leaves_only_result
def deduce_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Find the valid equivalence classes of each host in a table of ``url`` and ``html``.

    A token is frequent if it appears on at least ``min_pages`` and at least a ``min_share``
    fraction of its host's distinct pages. This also caps the template size at 1 / ``min_share``
    times the average token count per page. Pages with no host or no tokens are skipped, and
    duplicate pages are counted once.

    Returns:
        One row per ``host`` and ``class``, with its ordered ``tokens``, its page count (``pages``),
        its ``parent`` class and ``slot`` (the zero-based index of the parent token it follows; both
        null for top-level classes), and ``chars``, a map from each token to the average number of
        prose characters in its element per page.
    """
    host_pages = pages.select(
        extract_host().alias("host"), text_col("html").alias("html")
    ).dropna()
    tokenized = map_batches(host_pages, _tokenise, _PAGE_SCHEMA).filter(
        "size(tokens) > 0"
    )
    tokenized = tokenized.distinct().withColumn("page", F.xxhash64("tokens"))
    tokenized = materialize(tokenized, "page-tokens")
    classes = materialize(
        _find_equivalence_classes(tokenized, min_pages, min_share), "classes"
    )

    members = classes.select(
        "host", "class", F.explode(F.map_keys("chars")).alias("token")
    )
    members = members.groupBy("host").agg(
        F.collect_list(F.struct("token", "class")).alias("of")
    )
    members = materialize(
        members.withColumn("of", F.map_from_entries("of")), "class-members"
    )
    joined = tokenized.select("host", "tokens").join(with_join_hint(members), "host")
    placements = map_batches(joined, _place_classes, _PLACEMENT_SCHEMA)

    key_cols = ["host", "class"]
    most_common_placement = F.max(F.struct("count", "parent", "slot"))
    order_counts = (
        placements.groupBy(*placements.columns)
        .count()
        .groupBy(*key_cols, "tokens")
        .agg(F.sum("count").alias("agreeing"), most_common_placement.alias("at"))
    )
    valid_classes = order_counts.join(classes, key_cols).filter(
        F.col("agreeing") >= MIN_AGREEMENT * F.col("pages")
    )
    return valid_classes.select(
        *key_cols, "tokens", "pages", "at.parent", "at.slot", "chars"
    )


def _tokenise(batch: pa.RecordBatch) -> Columns:
    tokens, counts = [], []
    for page in map(read_page, batch["html"].to_pylist()):
        text_tokens, char_counts = {block.token for block in page.blocks}, Counter()
        for block in page.blocks:
            char_counts[page.elements[block.element].role] += block.prose_chars
        tokens.append(page.tokens)
        counts.append(
            [
                (t, n, t in text_tokens, char_counts[t])
                for t, n in Counter(page.tokens).items()
            ]
        )
    return {"host": batch["host"], "tokens": tokens, "counts": counts}


def _find_equivalence_classes(
    tokenized: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Group frequent tokens by occurrence vector, using the vector's hash as the ``class`` id.

    Text-only classes are dropped: with no tags, they are just passages shared by several articles.
    """
    min_support = F.greatest(F.lit(min_pages), min_share * F.count("*")).alias("needed")
    host_thresholds = materialize(tokenized.groupBy("host").agg(min_support), "hosts")
    vectors = (
        tokenized.select("host", "page", F.inline("counts"))
        .groupBy("host", "token", "is_text")
        .agg(
            F.bit_xor(F.xxhash64("page", "count")).alias("class"),
            F.count("*").alias("pages"),
            F.avg("chars").alias("chars"),
        )
    )
    chars_by_token = F.map_from_entries(F.collect_list(F.struct("token", "chars")))
    return (
        vectors.filter(F.col("pages") >= min_pages)
        .join(with_join_hint(host_thresholds), "host")
        .filter("pages >= needed")
        .groupBy("host", "class", "pages")
        .agg(chars_by_token.alias("chars"), F.every("is_text").alias("only_text"))
        .filter("size(chars) > 1 AND NOT only_text")
    )


def _place_classes(batch: pa.RecordBatch) -> Columns:
    rows = [
        (host, *placement)
        for host, tokens, members in zip(
            *(batch[c].to_pylist() for c in ("host", "tokens", "of"))
        )
        for placement in nest_classes(tokens, dict(members))
    ]
    column_names = ("host", "class", "tokens", "parent", "slot")
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}


def nest_classes(tokens: list[int], class_by_token: dict[int, int]) -> Iterator[tuple]:
    """Return the id, token order, parent and slot of each class that is valid on a page.

    If two classes interleave, the one with fewer tokens is invalid.
    """
    class_ids = [class_by_token[token] for token in tokens if token in class_by_token]
    class_tokens = defaultdict(list)
    for token in filter(class_by_token.__contains__, tokens):
        class_tokens[class_by_token[token]].append(token)
    orders = {
        class_id: list(dict.fromkeys(seen)) for class_id, seen in class_tokens.items()
    }
    orders = {
        c: order
        for c, order in orders.items()
        if order * class_tokens[c].count(order[0]) == class_tokens[c]
    }

    while True:
        # Stack of open classes, outermost first, with the number of tokens consumed for each.
        open_classes: dict[int, int] = {}
        placements = {}
        for class_id in filter(orders.__contains__, class_ids):
            innermost = next(reversed(open_classes), None)
            if class_id in open_classes and class_id != innermost:
                del orders[min(innermost, class_id, key=lambda c: len(orders[c]))]
                break
            placements.setdefault(
                class_id,
                (innermost, open_classes[innermost] - 1 if open_classes else None),
            )
            open_classes[class_id] = open_classes.get(class_id, 0) + 1
            if open_classes[class_id] == len(orders[class_id]):
                del open_classes[class_id]
        else:
            return (
                (class_id, order, *placements[class_id])
                for class_id, order in orders.items()
            )
