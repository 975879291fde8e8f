"""All HTML pages in this module are synthetic test data."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm.html_text import (
    extract_main_text,
    main_text,
    gaussian_smooth,
    two_means_threshold,
)
from barsmith.llm.queries import page_texts
from tests.llm.samples import documents, prose, read_table_rows, with_extra_columns
from tests.tables import collect_sorted_rows

FIRST, SECOND, THIRD = (prose(60, seed) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."
LINK_LIST_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)


@pytest.mark.parametrize(
    "layout",
    [
        f"<header>Site</header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{THIRD}</aside><footer>Ours</footer>",
        f"<div><div>{LINK_LIST_HTML}</div><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div><p>About us</p>{LINK_LIST_HTML}</div></div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<td><b>Buy</b> <i>now</i></table>",
        f"<body>{LINK_LIST_HTML}{ARTICLE_HTML}<hr>Contact us{LINK_LIST_HTML}",
        f'<form><div class="has-sidebar"><main>{ARTICLE_HTML}</main></div></form>',
        f'<article>{ARTICLE_HTML}<section id="userComments"><article><p>{THIRD * 4}</article></section></article>',
        f'<div>{ARTICLE_HTML.replace("<p>Yes", "<div class=ad-slot>Cheap flights</div><p>Yes")}<div>{LINK_LIST_HTML}</div></div>',
        f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1><p>By someone</p></header>')}<form>Mail us</form></article>",
        f'<head><title>{THIRD}</title><div><script>"</p>{THIRD}"</script>{ARTICLE_HTML}<p hidden>{THIRD}<!-- note --></div>',
        f"<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{LINK_LIST_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>Replies</h3>"
        + f"<div><a href=/u>Someone</a><p>{prose(12, 9)}</p></div>" * 9,
        f"<div>{ARTICLE_HTML}</div><div>"
        + f"<div><b>Someone</b><p>{prose(50, 9)}</p></div>" * 3,
    ],
)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(layout) == ARTICLE_TEXT


def test_handles_block_elements_entities_and_whitespace():
    html = "<article><p> a&amp;b \n <b>c</b>d&nbsp;&#233;<br>e <a href=x>f</a> g<ul><li>h<li>&lt;i&gt;</ul></article>"
    assert main_text(html) == "a&b cd é\ne f g\nh\n<i>"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0])).round(2).tolist() == [
        0,
        0.05,
        0.24,
        0.4,
        0.24,
        0.05,
        0,
    ]
    assert two_means_threshold(np.array([1, 90, 3, 70, 0, 2, 85.0])) == 70


HTML_FRAGMENTS = "<p>|</p>|<li>|<td>|<div>|</div>|<h1>|<nav>|<article>|<a href=x>|</a>|<head>|<svg>|<br/>|<select>".split(
    "|"
)
HTML_FRAGMENTS += (
    "<![|<![x]>|<!--|<?|<|&|&#x110000;|<script>|<span class=ad>|word".split("|")
)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_never_raises(fragments):
    assert isinstance(main_text(" ".join(fragments)), str)


def test_handles_edge_case_rows(spark):
    long_html = f"<p>{FIRST}</p>" * 5000
    nested_html = "<div><b>" * 20_000 + "deep"
    rows = [
        (None, "bare"),
        (1, None),
        (2, ""),
        (3, LINK_LIST_HTML),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (5, long_html),
        (6, nested_html),
    ]
    pages_df = with_extra_columns(
        documents(spark, rows, id_column="page_id", text_column="html"), "text"
    )
    expected = [
        "bare",
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join([FIRST] * 5000),
        "deep",
    ]
    assert [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ] == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_text_from_each_page(spark, market):
    expected = []
    for page_id, url, html in sorted(
        read_table_rows(market, "pages", "page_id", "url", "html")
    ):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", html)[1]),
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, market)) == expected


def test_tag_ratios_find_article_without_semantic_markup(market):
    pages = [html for (html,) in read_table_rows(market, "pages", "html")]
    stripped_pages = [
        re.sub(r"(</?)(?:nav|article|footer|div)[^>]*", r"\1div", html)
        for html in pages
    ]
    assert (
        np.mean(
            [
                main_text(original) == main_text(stripped)
                for original, stripped in zip(pages, stripped_pages)
            ]
        )
        > 0.97
    )
