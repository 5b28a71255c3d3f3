"""Extract the main text of web pages from the highest-weighted slots of their host's template.

The template identifies the text repeated on every page and where a host's pages usually have their
prose, so a short article outranks a long comment. Ads and menus also fill slots because they vary
by page. They are excluded either by lying outside the article element or by their markup.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.llm.batches import Columns, with_batch_columns
from coplay.llm.columns import with_join_hint, text_col, unique_column_name
from coplay.llm.markup import CONTAINER_TAGS, PARAGRAPH_TAGS, Block, Page, read_page
from coplay.llm.templates import deduce_templates, extract_host
from coplay.sources.workspace import materialize

# The article search descends into a child that exceeds this fraction of its parent's weight. The
# lower threshold applies to a child with the headline and body text, or tagged as the article.
DOMINANT_SHARE = 0.65
SUBSTANTIAL_SHARE = 0.2

# Link density above which a list or div is classified as a menu.
MENU_SHARE = 0.8

# Maps each token of a host's template to its element's mean prose length per page.
Template = Mapping[int, float]


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add or replace ``text`` with the article blocks from ``html``, joined by blank lines.

    Character references are decoded, and whitespace within a block collapses to one space. A single
    ``<br>`` also becomes a space, while two end the block. A null page yields an empty string. A
    page with no template (no ``url`` or no similar pages) is treated as a single slot. All rows and
    other columns are preserved.

    Args:
        templates: Output of ``deduce_templates``. Inferred from ``pages`` by default.
    """
    templates = deduce_templates(pages) if templates is None else templates
    host_col = unique_column_name(pages, "_host")
    template_col = unique_column_name(pages, "_template")
    tokens = F.flatten(F.collect_list(F.map_entries("chars"))).alias(template_col)
    host_templates = materialize(
        templates.groupBy(F.col("host").alias(host_col)).agg(tokens), "templates"
    )
    joined = pages.join(
        with_join_hint(host_templates), extract_host() == F.col(host_col), "left"
    )
    inputs = {"html": text_col("html"), "template": F.map_from_entries(template_col)}
    return with_batch_columns(
        joined, _extract_text_batch, "text string", **inputs
    ).drop(host_col, template_col)


def _extract_text_batch(batch: pa.RecordBatch) -> Columns:
    articles = (
        extract_article_blocks(read_page(html), dict(template or ()))
        for html, template in zip(
            batch["html"].to_pylist(), batch["template"].to_pylist()
        )
    )
    return {
        "text": ["\n\n".join(block.text for block in blocks) for blocks in articles]
    }


def extract_article_blocks(page: Page, template: Template) -> list[Block]:
    """Return the text blocks of a page's article in document order."""
    is_boilerplate = _flag_boilerplate(page, template)
    blocks = [block for block in page.blocks if not is_boilerplate[block.element]]
    slots = [block for block in blocks if block.token not in template]
    main_idx = _find_main_element(page, slots, template)
    in_main = _propagate_flags(
        page, (idx == main_idx for idx in range(len(page.elements)))
    )
    article = [block for block in slots if in_main[block.element]]
    template_blocks = [
        block for block in blocks if in_main[block.element] and block.token in template
    ]
    if template_blocks and _is_shared_article(page, main_idx, template_blocks, article):
        return extract_article_blocks(page, {})

    headlines = [block for block in slots if page.elements[block.element].tag == "h1"]
    if any(in_main[block.element] for block in headlines):
        return article
    return [block for block in headlines if block.element < main_idx][-1:] + article


def _is_shared_article(
    page: Page, main_idx: int, template_blocks: list[Block], slots: list[Block]
) -> bool:
    """Return whether the template text is the article, e.g. when a host's pages are duplicates."""
    if (
        not slots
        or main_idx
        and any(page.elements[block.element].tag == "h1" for block in template_blocks)
    ):
        return True
    roles = {page.elements[block.element].role for block in slots}
    same_role_blocks = (
        block for block in template_blocks if page.elements[block.element].role in roles
    )
    return sum(len(block.text) for block in same_role_blocks) > 2 * sum(
        len(block.text) for block in slots
    )


def _subtree_sums(
    page: Page, block_values: Iterable[tuple[Block, float]]
) -> list[float]:
    """Sum the block values over each element's subtree."""
    totals = [0.0] * len(page.elements)
    for block, value in block_values:
        totals[block.element] += value
    for idx in range(len(totals) - 1, 0, -1):
        totals[page.elements[idx].parent] += totals[idx]
    return totals


def _propagate_flags(page: Page, flags: Iterable[bool]) -> list[bool]:
    """Return, for each element, whether it or any of its ancestors is flagged."""
    inherited = list(flags)
    for idx in range(1, len(inherited)):
        inherited[idx] = inherited[idx] or inherited[page.elements[idx].parent]
    return inherited


def _flag_boilerplate(page: Page, template: Template) -> list[bool]:
    """Flag subtrees that are menus or marked as boilerplate, unless they wrap the article."""
    slots = [block for block in page.blocks if block.token not in template]
    prose_chars = _subtree_sums(page, ((block, block.prose_chars) for block in slots))
    linked_chars = _subtree_sums(page, ((block, block.linked_chars) for block in slots))
    headline_counts = _subtree_sums(
        page, ((b, page.elements[b.element].tag == "h1") for b in slots)
    )
    in_article = _propagate_flags(
        page, (element.tag in ("article", "main") for element in page.elements)
    )

    def is_boilerplate(idx: int) -> bool:
        element = page.elements[idx]
        if (
            not idx
            or headline_counts[idx]
            and (in_article[idx] or 2 * prose_chars[idx] > prose_chars[0])
        ):
            return False
        is_menu = linked_chars[idx] > MENU_SHARE * (
            linked_chars[idx] + prose_chars[idx]
        )
        return (
            element.is_marked_furniture
            or is_menu
            and element.tag in ("ul", "ol", "div")
        )

    return _propagate_flags(page, map(is_boilerplate, range(len(page.elements))))


def _weights(page: Page, slots: list[Block], template: Template) -> list[float]:
    """Return the prose length of each subtree, using the host's mean if known, else this page's."""
    roles = [page.elements[block.element].role for block in slots]
    role_counts = Counter(roles)
    block_weights = (
        template[role] / role_counts[role] if role in template else block.prose_chars
        for block, role in zip(slots, roles)
    )
    return _subtree_sums(page, zip(slots, block_weights))


def _find_main_element(page: Page, slots: list[Block], template: Template) -> int:
    """Return the main element's index, descending while one container holds the main content."""
    elements = page.elements
    weights = _weights(page, slots, template)
    children = defaultdict(list)
    for idx, element in enumerate(elements):
        children[element.parent].append(idx)
    headings = (block for block in slots if elements[block.element].tag in ("h1", "h2"))
    headline = min(
        headings, key=lambda block: elements[block.element].tag, default=None
    )
    headline_weights = _subtree_sums(
        page, [(headline, weights[headline.element])] if headline else []
    )

    def select_best(candidates: Iterable[int], ancestor: int, min_share: float) -> int:
        best = max(candidates, key=weights.__getitem__, default=0)
        return best if weights[best] > min_share * weights[ancestor] else 0

    def select_by_tag(tag: str) -> int:
        return select_best(
            (i for i, e in enumerate(elements) if e.tag == tag), 0, SUBSTANTIAL_SHARE
        )

    current = select_by_tag("article") or select_by_tag("main")
    while elements[current].tag != "article":
        nonempty_children = [child for child in children[current] if weights[child]]
        containers = [
            child
            for child in nonempty_children
            if elements[child].tag in CONTAINER_TAGS
        ]
        headline_containers = (
            child
            for child in containers
            if 0 < 2 * headline_weights[child] < weights[child]
        )
        best_child = select_best(
            headline_containers, current, SUBSTANTIAL_SHARE
        ) or select_best(containers, current, DOMINANT_SHARE)
        # Sibling paragraphs and siblings with the same role belong to the same article.
        same_role_count = sum(
            elements[child].role == elements[best_child].role
            for child in nonempty_children
        )
        has_paragraphs = current and any(
            elements[child].tag in PARAGRAPH_TAGS for child in nonempty_children
        )
        if not best_child or same_role_count > 1 or has_paragraphs:
            break
        current = best_child
    return current
