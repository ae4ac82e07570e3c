"""Tests for main-text extraction on synthetic page layouts and the sample pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    read_sample_rows,
    generate_sentence,
    with_conflicting_columns,
)
from wireloom.llm import queries
from wireloom.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    classify_by_context,
    extract_page_text,
)
from wireloom.runtime import create_local_dataframe

FIRST, SECOND, OTHER = (
    f"the of and {generate_sentence(seed, 60)} to in is" for seed in range(3)
)
BODY = f"<h1>A title</h1><p>{FIRST}<p>Short one.</p><p>{SECOND}</p>"
TEXT = f"A title {FIRST} Short one. {SECOND}"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/about'>About us</a></ul>"
KEYWORDS = "cheap flights hotels loans casino " * 8

LAYOUTS = {
    "marked": f"<header>Site</header><nav>{MENU}</nav><article>{BODY}</article><p>{OTHER}</p>",
    "main": f"<form><aside>{OTHER}</aside><main>{BODY}<form>Your name</form></main></form>",
    "named": f"<div id='topNav'>Site</div><div class='post has-sidebar'>{BODY}</div>"
    f"<div class='comment-list'><article>{OTHER * 9}</article></div>"
    f"<div class=cookie>{OTHER}</div>",
    "unnamed": f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>(c) Someone</div>",
    "replies": f"<article>{BODY}<article>{OTHER * 9}</article></article><article>{OTHER}</article>",
    "teaser": f"<div>{BODY}</div>{MENU}<article>More news</article>",
    "divided": f"<div>Site</div><div><div>A title</div><div>{FIRST}</div><div>Short one.</div>"
    f"<div>{SECOND}</div></div><div>(c) Someone</div>",
    "table": f"<table><tr><td>{MENU}</td><td>{BODY}</td><td>{KEYWORDS}</td></tr></table>",
    "flat": f"<p>Log in</p>{MENU}{BODY}<p>{KEYWORDS}</p><p>(c) Someone</p>",
    "interrupted": f"<article><header><h1>A title</h1></header>{FIRST}<div class=ad>Buy</div>Short "
    f"one.<aside>{OTHER}</aside><p hidden>x</p><p>{SECOND}</p>{MENU}"
    "<footer>Tags</footer></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>T</title><style>p{}</style><script>var a = '</p><p>x';</script></head>"
    assert (
        extract_page_text(f"<!DOCTYPE html>{head}<body><!-- <p>x --> {LAYOUTS[layout]}")
        == TEXT
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> caf&eacute;&#33; a&amp;lt;b\n\t<b>bo</b>ld<br>"
    page += "1 < 2 <a href=x>link</a> AT&T"
    assert extract_page_text(page) == "café! a&lt;b bold 1 < 2 link AT&T"
    assert extract_page_text("<article>Cut <![odd]>off <a href='htt") == "Cut off"
    assert extract_page_text(f"<article>&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"
    assert extract_page_text("<article><ul><li class=ad>Buy<li>Kept</ul>") == "Kept"


@pytest.mark.parametrize(
    "classes, expected",
    [
        ([GOOD, SHORT, SHORT, GOOD], [GOOD, GOOD, GOOD, GOOD]),
        ([GOOD, SHORT, BAD, SHORT], [GOOD, BAD, BAD, BAD]),
        ([GOOD, SHORT, NEAR_GOOD, SHORT, BAD], [GOOD, GOOD, GOOD, BAD, BAD]),
        ([BAD, NEAR_GOOD, SHORT, NEAR_GOOD], [BAD, BAD, BAD, BAD]),
    ],
)
def test_ambiguous_blocks_are_classified_by_context(classes, expected):
    assert classify_by_context(classes, BAD) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- <p> </p> <div> <article> <a &# x = ' ;".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 3000 + "<article>" + f"<p>{FIRST}" * 3000
    rows = [(1, None), (2, ""), (3, long_page), (None, BODY), (None, BODY), (4, MENU)]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, html string"), "text"
    )
    actual = extract_main_text(pages_df).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        " ".join([FIRST] * 3000),
        TEXT,
        TEXT,
        "",
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


@pytest.mark.parametrize("tag, least", [("div", 0.99), ("p", 0.94)])
def test_heuristics_extract_articles_without_semantic_markup(small_dir, tag, least):
    actual, expected = Counter(), Counter()
    for row in read_sample_rows(small_dir, "pages"):
        generic_html = re.sub(
            "<(/?)(article|nav|footer|div)[^>]*>", rf"<\1{tag}>", row["html"]
        )
        actual.update(
            (row["page_id"], word) for word in extract_page_text(generic_html).split()
        )
        expected.update((row["page_id"], word) for word in article(row["html"]).split())
    assert (actual & expected).total() >= least * max(actual.total(), expected.total())


def test_query_returns_full_text_of_sample_articles(spark, small_dir):
    expected = {
        row["page_id"]: article(row["html"])
        for row in read_sample_rows(small_dir, "pages")
    }
    actual = queries.page_texts(spark, small_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
