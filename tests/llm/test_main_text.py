"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from labelflow.llm import queries
from labelflow.llm.main_text import extract_main_text, main_text
from tests.llm.samples import prose
from tests.support import assert_rows, frame, read_rows

ONE = prose(1, 60)
TWO = prose(2, 40)
NOISE = prose(3, 300).replace(".", ",")
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><ul><li>a<li>b</ul><p>{TWO}</p>"
EXPECTED_TEXT = f"Title {ONE} Short. a b {TWO}"
LINKS_HTML = "".join(f'<li><a href="/{n}">{prose(n, 12)}</a></li>' for n in range(30))

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    "named": f'<div id="topMenu">{NOISE}</div><div class="post has-sidebar">{ARTICLE_HTML}</div>'
    f'<div class="cookie-notice"><p>{NOISE}</p></div>'
    f'<div id="comments"><article><p>{NOISE}</p></article></div>',
    "unnamed": f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>",
    "interrupted": f'<article><header><h1>Title</h1></header><p>{ONE}<span class="ad">Buy</span>'
    f'<div class="ad">{NOISE}</div><p>Short.<form><p>{NOISE}</p></form><p hidden>No</p>'
    f"<script>x = '</p><p>{NOISE}'</script><table><tr><td>a<td>b</table><ul>{LINKS_HTML}</ul>"
    f"<!-- <p>No</p> --><p>{TWO}</article><section><p>{NOISE}</p></section>",
    "in siblings": f'<div><h1>Title</h1><div class="x"><p>{ONE}</p><p>Short.</p></div>'
    f'<ol><li>a</li><li>b</li></ol><div class="x"><p>{TWO}</p></div><div>Tags</div></div>',
    "beside unnamed comments": f"<p>We use cookies.</p><div>{ARTICLE_HTML}</div>"
    f"<div><p>{prose(5, 90)}</p><p>{prose(6, 90)}</p><p>{prose(7, 90)}</p></div>",
    "in a misnamed wrapper": f'<div class="sidebar-left"><div class="post"><h2>Title</h2>'
    f"<section><p>{ONE}</p></section><section>Short. a b</section><section>{TWO}</section></div>"
    f'<div class="commentlist"><p>{NOISE}</p></div></div>',
    "above announced comments": f"<div>{ARTICLE_HTML}<h3>3 Comments</h3><div><h4>Jo</h4><p>{NOISE}</p>"
    "</div><h3>Leave a reply</h3><p>Be kind.</p></div>",
    "with a section of comments": f"<main>{ARTICLE_HTML}<section><h2>Comments (1)</h2><p>{NOISE}</p>"
    "</section></main>",
    "with an advert label": f"<article>{ARTICLE_HTML}<div>Advertisement</div></article>",
    "in a form": f"<form><div><ul>{LINKS_HTML[:200]}</ul></div><main>{ARTICLE_HTML}</main></form>",
    "in a table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head>"
    assert main_text(f"{head}<body>{LAYOUTS[layout]}</body></html>") == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b &#233;&nbsp;\n c<b>d</b><br>e &lt;p&gt;</p>", "a&b é cd e <p>"),
        ("just text", "just text"),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        ("<p>a<noscript><div><p>No</p></div></noscript>b</p>", "ab"),
        ("<title>never closed<body><p>text", "text"),
        ("<nav>only a menu</nav>", ""),
        ("<article><p><b>open<p>cut <a href=", "open cut"),
        ("<article>x</article></div></p><![if x]><![bad", "x"),
        (
            '<article><p><a href="/">a</a> <a href="/">b</a></p><p>text</p></article>',
            "a b text",
        ),
    ],
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<h2 class="section-header">Part</h2>', "Part"),
        ("<section><header><h2>Part</h2></header><p>Text</p></section>", "Part Text"),
        ('<h2 id="search-trees">Search trees</h2>', "Search trees"),
        (
            '<section id="related-work"><h2>Related work</h2><p>Text</section>',
            "Related work Text",
        ),
        ('<p>A <mark class="search-hit">found</mark> word</p>', "A found word"),
        (
            "<h2>Comments</h2><p>Start with #.</p><h2>Loops</h2>",
            "Comments Start with #. Loops",
        ),
        (
            '<div class="ad-header"><h2>Buy</h2></div><aside><h2>More</h2></aside><p>Text',
            "Text",
        ),
    ],
)
def test_preserves_article_content_resembling_boilerplate(part, text):
    page = f"<article><h1>Title</h1><p>{ONE}</p>{part}<p>{TWO}</p></article>"
    assert main_text(page) == f"Title {ONE} {text} {TWO}"


@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^>]*>", "".join(LAYOUTS.values())) + [*"<&x; "])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_duplicate_deeply_nested_and_long_pages(spark):
    long_text = prose(4, 50_000)
    rows = [(1, None, None), (None, "u", ""), (2, "u", "<div>" * 20_000 + "deep")]
    rows += [(3, "u", "<article><p>" + long_text.replace(". ", ".<p>"))] * 2
    schema = "page_id bigint, url string, html string, text int"
    result = extract_main_text(frame(spark, [(*row, 0) for row in rows], schema))
    assert_rows(
        result,
        [(1, None, ""), (None, "u", ""), (2, "u", "deep"), *[(3, "u", long_text)] * 2],
    )
    assert extract_main_text(frame(spark, [], schema)).count() == 0


def test_page_texts_query_returns_article_text(spark, data_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    assert_rows(
        queries.page_texts(spark, data_dir),
        map(build_expected_row, read_rows(data_dir, "pages")),
    )
