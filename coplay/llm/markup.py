"""Parse possibly malformed HTML into an element tree, text blocks and a token sequence.

A token is a start tag, an end tag or a block's text, combined with its ancestor path. The same tag
or sentence at a different path therefore produces a different token.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import takewhile

from xxhash import xxh3_64_intdigest

# Elements that form a text block, and elements that contain such blocks.
PARAGRAPH_TAGS = frozenset(
    "h1 h2 h3 h4 h5 h6 p pre blockquote li dt dd figcaption caption".split()
)
CONTAINER_TAGS = frozenset(
    "article main section div center form table tbody tr td".split()
)

# Elements whose content is not part of an article.
BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog search".split())
CONTROL_TAGS = frozenset("button select label svg canvas video audio object".split())

_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "ul ol dl figure address details summary fieldset hgroup thead tfoot th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe noframes".split()
}

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)

# Keywords after these modifiers are ignored: they only qualify the element, as in "has-sidebar".
_MODIFIER_KEYWORDS = frozenset("has no with without category tag".split())

# Layout elements with no class, id or role. The first few per parent are identified by position.
_LAYOUT_PATH_SEGMENTS = frozenset(["<div >", "<table >", "<td >"])
_MAX_LAYOUT_POSITIONS = 8

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"(?<=&#)0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    """A block-level element. ``role``, a hash of its path, is also the token of its start tag."""

    tag: str
    parent: int
    role: int
    is_marked_furniture: bool = False
    is_in_link: bool = False


@dataclass(slots=True)
class Block:
    """A run of text. ``element`` is the index of the element that directly contains it."""

    element: int
    text: str
    token: int
    linked_chars: int

    @property
    def prose_chars(self) -> int:
        """The number of characters outside links."""
        return max(len(self.text) - self.linked_chars, 0)


@dataclass
class Page:
    """Elements, blocks and tokens in document order. The first element is the root."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1, 0)])
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def read_page(html: str) -> Page:
    """Parse an HTML page, discarding scripts, styles, comments, controls and the title."""
    builder, pos = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        (is_end_tag, tag, attributes), pos = match.groups(), match.end()
        tag = tag and tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        elif tag and tag not in ("html", "head", "body"):
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    return builder.finish()


def _hash_token(path_hash: int, content: str) -> int:
    return xxh3_64_intdigest(content.encode(), path_hash) >> 1


@lru_cache(maxsize=4096)
def _parse_tag(tag: str, attributes: str) -> tuple[str, bool]:
    """Return a tag's path segment (without digits, which vary by page) and its boilerplate flag."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    words = {
        word
        for name in names
        for word in takewhile(
            lambda w: w not in _MODIFIER_KEYWORDS,
            map(str.lower, _NAME_WORD_PATTERN.findall(name)),
        )
    }
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    # Block tags only: on an inline tag, a class like "comment" may just as well mark a code comment.
    has_keyword = tag in _BLOCK_TAGS and not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    label = "".join(char for name in names[:1] for char in name if not char.isdigit())
    return (
        f"<{tag} {label}>",
        is_hidden or has_keyword or tag in BOILERPLATE_TAGS or tag in CONTROL_TAGS,
    )


class _PageBuilder:
    """Builds a page from tags and text, inferring omitted end tags."""

    def __init__(self) -> None:
        self.page = Page()
        self._current = 0
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._pieces: list[str] = []
        self._after_break = False
        self._linked_chars = 0
        self._in_link = False
        # The inline tag whose content is being skipped, with one entry per nesting level.
        self._skipping: list[str] = []

    def add_text(self, raw: str) -> None:
        if not self._skipping:
            text = unescape(
                _NUMERIC_CHARREF_PATTERN.sub(r"\1", raw) if "&#" in raw else raw
            )
            self._pieces.append(text)
            self._after_break &= text.isspace()
            self._linked_chars += self._in_link and len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        if tag in _BLOCK_TAGS:
            while elements[self._current].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._leave()
            self._end_block()
            segment, is_boilerplate = _parse_tag(tag, attributes)
            if segment in _LAYOUT_PATH_SEGMENTS:
                self._siblings[self._current, segment] += 1
                segment += str(
                    min(self._siblings[self._current, segment], _MAX_LAYOUT_POSITIONS)
                )
            path_hash = _hash_token(elements[self._current].role, segment)
            elements.append(
                Element(tag, self._current, path_hash, is_boilerplate, self._in_link)
            )
            self._current = len(elements) - 1
            self._open_tags[tag] += 1
            self.page.tokens.append(path_hash)
        elif tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if (
                self._skipping[-1:] == [tag]
                or not self._skipping
                and _parse_tag(tag, attributes)[1]
            ):
                self._skipping.append(tag)

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._leave() != tag:
                continue
        elif tag == "p":
            self._end_block()
        elif tag == "a":
            self._in_link = False
        elif self._skipping[-1:] == [tag]:
            self._skipping.pop()

    def finish(self) -> Page:
        while self._current:
            self._leave()
        self._end_block()
        return self.page

    def _leave(self) -> str:
        self._end_block()
        element = self.page.elements[self._current]
        self.page.tokens.append(_hash_token(element.role, "</>"))
        self._open_tags[element.tag] -= 1
        self._current, self._skipping = element.parent, []
        self._in_link &= element.is_in_link
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            token = _hash_token(self.page.elements[self._current].role, f" {text}")
            self.page.blocks.append(
                Block(self._current, text, token, self._linked_chars)
            )
            self.page.tokens.append(token)
        self._pieces, self._linked_chars = [], 0
