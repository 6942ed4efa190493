"""Tests for HTML article extraction. All pages are synthetic."""

import html
import re
from collections import Counter
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.llm import queries
from chartlake.llm.articles import extract_articles, extract_main_text
from tests.llm.samples import row_counts, sql_row_counts

FIRST_PARAGRAPH = "The harbour, closed since spring, opened again on Monday, and the boats left at dawn."
SECOND_PARAGRAPH = "Fishers, who had waited for months, said the new wall would hold, even in a winter storm."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = (
    "<p>Well, well, well, I never, ever, thought so, and said so, again, and again.</p>"
    * 5
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, to read</a>' for n in range(30)
)
PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article>{ARTICLE_HTML}</article><footer>{COMMENTS_HTML}</footer>",
        f'<div>{ARTICLE_HTML}</div><div id="readerComments"><article>{COMMENTS_HTML}</article></div>',
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f'<main><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy</div><aside>Tip</aside><p>{SECOND_PARAGRAPH}</main>',
        f"<article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul><form><p>Your name, please</form></article>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}</table>",
        f'<div class="part"><p>{FIRST_PARAGRAPH}</div><div role="dialog">Cookies</div><div class="part">'
        f"<p>{SECOND_PARAGRAPH}</div>",
        f'<title>T</title><script>a="</p>"</script><style>p{{}}</style><!-- <p>x --><![if]>{ARTICLE_HTML}',
        f'<div>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<span hidden>x</span><p style="display: none">y</div>',
        f"<section><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></section>",
        f'<div class="content no-sidebar">{ARTICLE_HTML}</div><div class="ad content">Buy</div>',
        "<div>" * 20_000 + ARTICLE_HTML,
    ],
    ids=count(),
)
def test_removes_boilerplate(page):
    assert extract_main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><header><h1>Open</h1></header>{ARTICLE_HTML}</article>",
        f'<form><div class="has-sidebar"><h1>Open</h1>{ARTICLE_HTML}</div></form>',
        f"<article><h1>Open</h1><div>{ARTICLE_HTML}</div></article>",
        f'<article class="tag-social"><h1>Open</h1>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside>',
    ],
    ids=count(),
)
def test_keeps_article_headline(page):
    assert extract_main_text(page) == f"Open\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_paragraph_like_sibling():
    page = f"<div>{ARTICLE_HTML * 3}</div><p>{FIRST_PARAGRAPH}</p><p>Print</p>"
    assert extract_main_text(page).splitlines() == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ] * 3 + [FIRST_PARAGRAPH]


def test_keeps_short_text_between_content_blocks():
    short_blocks = (
        "<h2>Sub</h2><p>Short sentence.</p><ul><li>Item</ul>Loose<div>Line</div>"
    )
    boilerplate = '<p><a href="/more">More</a></p><p class="ad">Buy</p>'
    body = f"<div class=part>{ARTICLE_HTML * 5}</div>{short_blocks}{boilerplate}<div class=part>{ARTICLE_HTML}</div>"
    assert extract_main_text(f"<p>Back</p>{body}<p>Print</p>").splitlines() == [
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5,
        *[
            "Sub",
            "Short sentence.",
            "Item",
            "Loose",
            "Line",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
        ],
    ]


def test_keeps_high_scoring_sibling_of_div_but_not_of_article():
    assert (
        extract_main_text(
            f"<div>{ARTICLE_HTML * 5}</div><div>{ARTICLE_HTML * 2}</div><p>Print"
        ).count(FIRST_PARAGRAPH)
        == 7
    )
    assert (
        extract_main_text(
            f"<article>{ARTICLE_HTML * 5}</article><div>{ARTICLE_HTML * 2}</div>"
        ).count(FIRST_PARAGRAPH)
        == 5
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<article><p> a&amp;lt;\n\t<b>b</b>c &#x1F600;&eacute; <p><p>1 < 2<ul><li>x<li>y</ul>"
    assert extract_main_text(page) == "a&lt; bc 😀é\n1 < 2\nx\ny"


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <!-- --> & &# ; ' p div a li td svg script h1 hidden x, <p> </p> "
            "<html> </html> <header> <div> </div>".split() + [" "]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_main_text("".join(fragments)).splitlines()
    )


def test_extracts_non_null_text_for_every_row(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<nav>Home</nav>"),
    ]
    pages_df = spark.createDataFrame(
        [*rows, (3, "u", ARTICLE_HTML * 5000)], PAGE_SCHEMA
    )
    articles_df = extract_articles(pages_df.withColumn("text", F.lit(0)))
    long_text = "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5000)
    assert row_counts(articles_df) == Counter(
        [*((*row[:2], "") for row in rows), (3, "u", long_text)]
    )


def test_empty_input(spark):
    assert extract_articles(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_html_extraction_query_returns_article_element_text(spark, sample_dir):
    expected = Counter()
    for page_id, url, page in sql_row_counts("SELECT * FROM pages", sample_dir):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected[page_id, url, text, len(text)] += 1
    assert row_counts(queries.html_extraction(spark, sample_dir)) == expected
