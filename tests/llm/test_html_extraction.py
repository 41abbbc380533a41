"""Tests for HTML main text extraction. All pages defined in this module are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    smooth,
    two_means_threshold,
)
from rollbook.llm.jobs import page_texts
from tests.llm.corpora import read_rows
from tests.support import to_multiset, get_executed_plan

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower meadow had become a lake. "
    * 3
    + "So it began."
)
SECOND_PARAGRAPH = (
    "Farmers moved their herds uphill while the council argued about the old embankment. "
    * 3
    + "It held."
)
COMMENT_TEXT = (
    "I remember the flood of my childhood, when we rowed to school and nobody minded at all. "
    * 2
)
ARTICLE_HTML = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>Yes.</p><ul><li>Sand<li>Bags</ul><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = "\n".join(
    [
        "High water",
        FIRST_PARAGRAPH,
        "Later",
        "Yes.",
        "Sand",
        "Bags",
        SECOND_PARAGRAPH,
        "End.",
    ]
)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Another section</a></li>" * 5 + "</ul>"
HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <nav> <a> <main> <h1> <article> </div> <![ <! < &# x y".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}<aside>{COMMENT_TEXT}</aside>
        <div class="adSlot">{COMMENT_TEXT}</div></article><section id="comments">
        {f"<article><p>{COMMENT_TEXT}</p></article>" * 9}</section></main><footer>{COMMENT_TEXT}</footer>""",
    "named": f"""<div class="cookie-notice">{COMMENT_TEXT}</div><div class="page with-sidebar"><div class="post">{ARTICLE_HTML}
        <form><label>Your address</label><input></form></div><div id="sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    "unnamed": f"""<div class="a1">{NAV_LINKS_HTML}</div><div class="a2">Open daily</div><div class="a3">{ARTICLE_HTML}</div>
        <div class="a4"><div><b>Ann</b><p>{COMMENT_TEXT}</p></div><div><b>Bo</b><p>{COMMENT_TEXT}</p></div></div>
        <div class="a5"><span>Imprint</span> <span>2020</span></div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><b>Weather</b> <i>fine</i></table>",
    "flat": f"<div>Open daily</div>{NAV_LINKS_HTML}{ARTICLE_HTML}{NAV_LINKS_HTML}<div>Imprint</div>",
    "form around all": f"<form id='page'><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "in parts": f"<div>{NAV_LINKS_HTML}</div><div><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section></div>",
    "with a lead": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('<h2>', '<div class=more><h2>')}</div></div>",
    "long comment": f"<div class=a>{ARTICLE_HTML}</div><div class=b><div><b>Ann</b><p>{COMMENT_TEXT * 6}</p></div></div>",
    "odd category": f"<article class='category-social'>{ARTICLE_HTML}</article><div id=comments>{COMMENT_TEXT * 9}</div>",
    "own header": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1><p>By Ann</p></header>')}</article>",
    "header of a post": f"""<div>{NAV_LINKS_HTML}</div><div class=post><div class=post-header>
        {ARTICLE_HTML.replace("</h1>", "</h1><p>By Ann</p></div><div class=text>")}</div></div>""",
    "teasers as articles": f"""<div>{ARTICLE_HTML}</div>
        <div>{"<article><h3><a href=/>Also</a></h3><p>Read on about the harvest.</p></article>" * 3}</div>""",
    "one teaser": f"""<div>{ARTICLE_HTML}</div>
        <div><article><h3><a href=/>Also</a></h3><p>Read on about the harvest.</p></article></div>""",
    "teaser first": f"<article><p>{COMMENT_TEXT}</p></article><div>{ARTICLE_HTML}</div>",
    "one unnamed comment": f"<div>{ARTICLE_HTML}</div><article><b>Ann</b><p>{COMMENT_TEXT * 6}</p></article>",
    "teaser as main": f"<div>{ARTICLE_HTML}</div><main><p>Read on about the harvest.</p></main>",
    "article among teasers": f"<article>{ARTICLE_HTML}</article>{f'<article><p>{COMMENT_TEXT}</p></article>' * 3}",
    "in several articles": f"""<div>{NAV_LINKS_HTML}</div><div>
        {ARTICLE_HTML.replace("</h1>", "</h1><article>").replace("<h2>", "</article><article><h2>")}</article></div>""",
    "sparse end of an article": f"<article>{ARTICLE_HTML}<div>{NAV_LINKS_HTML}<div><i></i><b>Print</b></div></div></article>",
    "wrapped paragraphs": f"""<div>{NAV_LINKS_HTML}</div>
        <div>{ARTICLE_HTML.replace("<p>", "<div class=para>").replace("</p>", "</div>")}</div><div>{NAV_LINKS_HTML}</div>""",
    "rows of a grid": f"""<div>{NAV_LINKS_HTML}</div><div class=row><div class=wide>
        {ARTICLE_HTML.replace("<h2>", "</div><div class=slim>Open daily</div></div><div class=row><div class=wide><h2>")}
        </div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Site</title><style>p{color:red}</style><script>var a = '</p><p>no';</script></head>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body class='has-menu'>{LAYOUTS[layout]}</body></html>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> Fish\n&amp;\tchi<b>ps</b> &#8364;5 &lt;now&gt; <!-- no --></p>",
            "Fish & chips €5 <now>",
        ),
        ("<article><p><b>one<br>two<p>three</i></article>", "one\ntwo\nthree"),
        (
            "<p>seen <span hidden>a</span><span style='display: none'>b</span><![odd]>text</p>",
            "seen text",
        ),
        (f"<div>{COMMENT_TEXT}</div><article><p>Short.</p></article>", "Short."),
        ("<div class=a>first one</div><div class=b>other one</div>", "first one"),
        (
            f"<div><h1>A</h1><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div>",
            f"A\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}",
        ),
        ("no markup", "no markup"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{FIRST_PARAGRAPH}" * 5000, "\n".join([FIRST_PARAGRAPH] * 5000)),
        ("<article><a href=/>Nothing but a link</a>.</article>", ""),
    ],
    ids=range(11),
)
def test_handles_html_edge_cases(page, text):
    assert extract_page_text(page) == text


def test_prefers_denser_text_regardless_of_tag_when_headline_is_missing():
    story = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
    teaser = "<p>Read on about the harvest.</p>"
    assert (
        extract_page_text(f"<div>{story}</div><article>{teaser}</article>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(f"<div>{teaser}</div><article>{story}</article>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_smoothing_and_clustering():
    ratios = np.array([0, 0, 0, 0, 6, 0.5, 6, 0, 0, 0, 0])
    smoothed = smooth(ratios, 1.0)
    assert smoothed[5] > two_means_threshold(smoothed) > smoothed[2]
    assert (
        smooth(np.full(3, 4.0), 2.0) == pytest.approx([4, 4, 4])
        and two_means_threshold(np.full(3, 4.0)) == 2
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "old"),
        (None, "", "old"),
        (2, "<p>a</p>", "old"),
        (2, "<p>a</p>", "old"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert to_multiset(extract_main_text(pages_df)) == {
        (1, ""): 1,
        (None, ""): 1,
        (2, "a"): 2,
    }


def test_extracts_article_element_from_supplied_pages(spark, supplied_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?p>|<br>|</?h1>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", x)).split())
                    for x in blocks
                ),
            )
        )

    result_df = page_texts(spark, supplied_dir)
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in read_rows(supplied_dir, "pages")
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert to_multiset(result_df) == {(*row, len(row[2])): 1 for row in expected}
