"""Tests for template inference and main-text extraction on synthetic pages."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coplay.llm.extraction import extract_article_blocks, extract_main_text
from coplay.llm.markup import read_page
from coplay.llm.queries import page_main_text
from coplay.llm.templates import deduce_templates, nest_classes
from tests.compare import assert_same_rows
from tests.llm.tables import (
    generate_text,
    read_table_rows,
    table,
    with_colliding_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
FRAGMENTS = [
    " ",
    *'< > </ <p> </p> <div </div> <li> <a href=" <!-- <script> &# 9 x'.split(),
]


def extract_without_template(html):
    return [block.text for block in extract_article_blocks(read_page(html), {})]


def make_unlabelled_page(page_num, num_words):
    """Return (html, main text) for a page whose boilerplate is only detectable across pages."""
    blocks = [
        generate_text(4, f"title {page_num}"),
        *(generate_text(num_words, f"{page_num} {n}") for n in range(page_num)),
    ]
    html = f"""<div class=a><div>The Daily Example, est. 1900</div></div>
        <div class=b id=page-{page_num}><h1>{blocks[0]}</h1><p>{"<p>".join(blocks[1:])}
        <div class=c>Please tell your friends about us.</div></div>
        <div class=d><p>{generate_text(60, f"reader {page_num}")}</div><div class=e>{generate_text(300, "legal")}"""
    return html, "\n\n".join(blocks)


def test_decodes_entities_and_normalizes_whitespace():
    html = """<!DOCTYPE html><title>T</title><style>p{}</style><!-- <p>no --><H1 title="a>b">A&amp;B
        </H1><p>one <b>t</b>wo<br>three&nbsp;&#x41; 1 < 2<script>"</p>"</script><button>no</button>
        <p> </p><ul><li>x<li><a href=u>y</a> and more</ul><table><tr><td>c<td>d</table>tail"""
    assert extract_without_template(html) == [
        "A&B",
        "one two three A 1 < 2",
        "x",
        "y and more",
        "c",
        "d",
        "tail",
    ]


def test_removes_boilerplate_from_single_page_using_markup():
    html = f"""<form><div class="has-sidebar"><header><h1>Site</h1></header><nav>Home</nav>
        <div id="cookieNotice">We use cookies.</div>
        <article><header><h1>Headline</h1></header><p>{generate_text(50, 1)}</p><div class="ad">Buy</div>
        <ul><li><a href=a>Next</a><li><a href=b>Last</a></ul><p hidden>no</p><p>End.</p>
        <section class="comments"><article><p>First!</p></article></section></article>
        <aside>More</aside><footer>Imprint</footer></div></form>"""
    assert extract_without_template(html) == ["Headline", generate_text(50, 1), "End."]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div>{side}</div><div><h1>Head</h1><p>{a}<p>{b}</div><div><p>{reader}</div></div>",
        "<table><tr><td>{side}<td><h2>Head</h2>{a}<br>\n<br>{b}<td>{side}</table>",
        "<div class=top><h1>Head</h1></div><div class='text has-comments'><p>{a}<p>{b}</div>{side}",
        "<main><section><h1>Head</h1><p>{a}</section><section><p>{b}</section></main><p>{reader}",
        "<div class=x1><h1>Head</h1><div>{a}</div><div>{b}</div></div><div class=y>{side}</div>",
    ],
)
def test_extracts_article_from_common_layouts(layout):
    texts = {
        "a": generate_text(20, 1),
        "b": generate_text(80, 2),
        "side": generate_text(15, 3),
        "reader": generate_text(150, 4),
    }
    assert extract_without_template(layout.format(**texts)) == [
        "Head",
        texts["a"],
        texts["b"],
    ]


def test_keeps_short_body_with_long_headline():
    html = (
        "<div class=a><h1>A headline of some length</h1></div><div class=b><p>{}</div>"
    )
    assert extract_without_template(html.format(generate_text(12, 1))) == [
        "A headline of some length",
        generate_text(12, 1),
    ]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_without_template("".join(fragments))
    )


def test_keeps_only_ordered_and_nested_classes():
    class_by_token = dict(
        enumerate("page page page item item crossing crossing mixed mixed".split(), 1)
    )
    valid_classes = nest_classes(
        [1, 6, 2, 7, 4, 5, 4, 5, 8, 9, 9, 8, 3], class_by_token
    )
    assert list(valid_classes) == [
        ("page", [1, 2, 3], None, None),
        ("item", [4, 5], "page", 1),
    ]


def test_inferred_template_removes_unlabelled_boilerplate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    samples = [
        make_unlabelled_page(page_num, 5 if page_num == 1 else 90)
        for page_num in range(1, 7)
    ]
    rows = [
        (n, f"https://User@News.example:8{n}/{n}", html)
        for n, (html, _) in enumerate(samples)
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    templates_df = deduce_templates(pages_df)
    root, paragraph = sorted(templates_df.collect(), key=lambda row: -len(row.tokens))
    assert (root.parent, root.pages, paragraph.parent) == (None, 6, root["class"])
    result = extract_main_text(pages_df, templates_df).select("page_id", "text")
    assert_same_rows(result, [(n, text) for n, (_, text) in enumerate(samples)])
    assert "\n\n".join(extract_without_template(samples[0][0])) != samples[0][1]


def test_preserves_text_of_duplicates_shared_lines_and_edge_cases(spark):
    def add_page(host, *blocks):
        advert = f'<div class="ad">{len(rows)}</div>'
        html = f"{advert}<article><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</article>"
        rows.append(
            (len(rows) // 2, host and f"http://{host}/", html, "\n\n".join(blocks))
        )

    rows = [(None, "http://mixed/", None, ""), (1, "", "", "")]
    rows.append((1, "::", "<div>" * 9000 + "x", "x"))
    for page_num in range(6):
        add_page("copies", "Same", generate_text(30, 1), generate_text(30, 2))
        add_page(
            "edits", "Same", generate_text(30, 1), f"{generate_text(30, 2)} {page_num}"
        )
        add_page(
            "mixed",
            f"No. {page_num}",
            generate_text(30, page_num),
            *["Shared.", "Lines."] * (page_num < 4),
        )
    add_page(None, "Long", *(generate_text(20, n) for n in range(3000)))
    pages_df = with_colliding_columns(
        table(spark, [*rows, rows[-2]], f"{PAGES_SCHEMA}, text string")
    )
    result = extract_main_text(pages_df)
    assert result.columns == pages_df.columns
    assert_same_rows(result, pages_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_page_main_text_returns_article_text(spark, data_root, scale):
    data_dir, expected = str(data_root / scale), []
    for page_id, url, html in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_main_text(spark, data_dir), expected)
