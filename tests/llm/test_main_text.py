"""Test main text extraction on synthetic pages, and on sample pages whose articles can be extracted by regex."""

import html
import re

import pytest

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import to_multiset, create_df
from threadmill.llm import queries
from threadmill.llm.main_text import extract_main_text, extract_page_text

LONG_PARAGRAPH = (
    "The river runs to the sea and it is one of the longest in the land. " * 4
).strip()
MEDIUM_PARAGRAPH = (
    "It is said that the mill on the hill was built by the first of the settlers."
)
SPAM_KEYWORDS = " ".join(["cheap", "watches", "loans", "tickets"] * 8)
MENU_HTML = "<div><a href='/'>Home</a> | <a href='/a'>About us</a></div>"


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"{MENU_HTML}<h2>Title</h2><p>{LONG_PARAGRAPH}<p>Short.<p>{LONG_PARAGRAPH}</p><p>Share</p>{MENU_HTML}",
            f"Title {LONG_PARAGRAPH} Short. {LONG_PARAGRAPH}",
        ),
        (
            f"<p>{MEDIUM_PARAGRAPH}</p>{MENU_HTML}<p>{LONG_PARAGRAPH}</p><p>{MEDIUM_PARAGRAPH}</p><p>{SPAM_KEYWORDS}</p>",
            f"{LONG_PARAGRAPH} {MEDIUM_PARAGRAPH}",
        ),
        (
            f"<div>{MENU_HTML}<p>Log in</p></div><div><p>Lead.</p><p>{LONG_PARAGRAPH}</p><p>End.</p></div>",
            f"Lead. {LONG_PARAGRAPH} End.",
        ),
        (f"{MENU_HTML}<p>{MEDIUM_PARAGRAPH}</p>", MEDIUM_PARAGRAPH),
        (
            f"<header>{LONG_PARAGRAPH}</header><p>{LONG_PARAGRAPH}</p><aside>{LONG_PARAGRAPH}</aside><form>{LONG_PARAGRAPH}</form><footer>{LONG_PARAGRAPH}",
            LONG_PARAGRAPH,
        ),
        (
            f"<div id=cookieNotice>{LONG_PARAGRAPH}</div><div class=has-sidebar>{LONG_PARAGRAPH}</div><ol class=comment-list>{LONG_PARAGRAPH}",
            LONG_PARAGRAPH,
        ),
        (
            f"<p>{LONG_PARAGRAPH}</p><article><h1>T</h1><p>{MEDIUM_PARAGRAPH}</p></article><p>{LONG_PARAGRAPH}</p>",
            f"T {MEDIUM_PARAGRAPH}",
        ),
        (
            f"<main><header><h1>T</h1></header><div class=ad>Buy</div><p>{SPAM_KEYWORDS}</p>{MENU_HTML}End",
            f"T {SPAM_KEYWORDS} End",
        ),
        (
            f"<article>{LONG_PARAGRAPH}<section id=comments><article>{LONG_PARAGRAPH}</article></section></article>",
            LONG_PARAGRAPH,
        ),
        (
            f"<form><div class='sidebar-left'><nav>Menu</nav><main><p>{LONG_PARAGRAPH}</p></main></div></form>",
            LONG_PARAGRAPH,
        ),
        (
            f"<form id=page>{MENU_HTML}<p>{LONG_PARAGRAPH}</p><footer>{LONG_PARAGRAPH}</footer></form>",
            LONG_PARAGRAPH,
        ),
        (
            f"<main><p>Sign up</p><article>{MEDIUM_PARAGRAPH}</article><div>{LONG_PARAGRAPH}</div></main>",
            MEDIUM_PARAGRAPH,
        ),
        (
            "<article>un<b>bro</b>ken<br>a&amp;b &#233;&lt;p&gt;\n\t x <a href=y>link</a>",
            "unbroken a&b é<p> x link",
        ),
        (
            "<title>T</title><article>a<script>'</p>'</script><!-- c --><style>p{}</style><i hidden>h</i>b",
            "ab",
        ),
        (
            "<article>a</div></span><![odd]> &#" + "0" * 5_000 + "65; <a href='cut",
            "a A",
        ),
        ("<article>" + "<div>" * 20_000 + "deep", "deep"),
        (MENU_HTML, ""),
    ],
    ids=lambda text: text[:25],
)
def test_extracts_only_article_text(page, expected):
    assert extract_page_text(page) == expected


def test_extracts_full_article_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        text = " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.html_extraction(spark, sample_dir)) == to_multiset(
        expected
    )


def test_returns_one_result_per_edge_case_row(spark):
    text_by_page = {
        None: "",
        "": "",
        "<article>🙂": "🙂",
        f"<p>{LONG_PARAGRAPH}" * 2_000: " ".join([LONG_PARAGRAPH] * 2_000),
    }
    rows = [(page_id, None, page) for page in text_by_page for page_id in (1, 1, None)]
    extracted_df = extract_main_text(
        with_conflicting_columns(create_df(spark, queries.SCHEMAS["pages"], rows))
    )
    assert to_multiset(extracted_df) == to_multiset(
        (page_id, None, text_by_page[page], len(text_by_page[page]))
        for page_id, _, page in rows
    )
