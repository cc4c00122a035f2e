"""Tests for link extraction, manifests and site selection, using synthetic listing pages."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, read_files, create_df
from threadmill.functions.links import extract_anchors
from threadmill.operators.manifest import select_download_links, listed_sites
from threadmill.plans.convert import publish_manifest
from threadmill.sources.csv_files import read_manifest

LISTING_HTML = """
<a class="stealth download-pill" href="/d/alpha.qa.com.7z">kept</a>
<A HREF='/d/beta.net.7z' CLASS='stealth  download-pill'>kept; the ending stays</A>
<a class="stealth download-pill" href=/d/big.com-Posts.7z>kept; never closed
<a class="stealth download-pill" href="/d/hobby.qa.com.7z">kept</a>
<a class="stealth download-pill" href="/d/a&amp;b, &quot;c&quot;.txt ">kept; no archive</a>
<a class="download-pill stealth" href="/d/no1.com.7z">other order</a>
<a class="stealth download-pill x" href="/d/no2.com.7z">extra class</a>
<a class="stealth download-pill">no href</a>
<!-- <a class="stealth download-pill" href="/d/no3.com.7z">comment</a> -->
<script>s = '<a class="stealth download-pill" href="/d/no4.com.7z">';</script>
"""
MANIFEST_CSV = """Download Links,Platform Name
https://example.org/d/alpha.qa.com.7z,alpha.qa
https://example.org/d/beta.net.7z,beta.net.7z
https://example.org/d/big.com-Posts.7z,big.com-Posts.7z
https://example.org/d/hobby.qa.com.7z,hobby.qa
"https://example.org/d/a&b, ""c"".txt ","a&b, ""c"".txt "
"""


def pages(spark, *htmls):
    return create_df(
        spark,
        "listing_pages",
        [(i, "url", datetime(2024, 1, 1), html) for i, html in enumerate(htmls)],
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (None, []),
        ("<a href>", [("", None)]),
        (f'<a href="&#{65:0200};">', [("A", None)]),
        ('<a title="a > b" class="" data-href="no" href=" x ">', [(" x ", "")]),
        ('<a href="x"/><abbr href="y"><a name="z">', [("x", None)]),
        ("<div title='<a href=x>'><style><a href=y></style>", []),
        ('<a class=" One\n\ttwo " href="&#233;&eacute;">', [("éé", "One two")]),
    ],
)
def test_extract_anchors_matches_browser_parsing(html, expected):
    assert extract_anchors(html) == expected


MARKUP_FRAGMENTS = [
    "<",
    ">",
    "<!",
    "<![",
    "]]>",
    "]>",
    "<?",
    "</",
    "<!--",
    "-->",
    "<a ",
    "x",
    "=",
    '"',
    "&#",
    "9" * 5_000,
    "\0",
]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_markup_does_not_drop_preceding_anchors(fragments):
    assert extract_anchors('<a href="first">' + "".join(fragments)) == [("first", None)]


def test_publish_manifest_writes_single_ordered_file_and_overwrites_existing(
    spark, tmp_path
):
    path = str(tmp_path / "links.csv")
    publish_manifest(pages(spark, None, LISTING_HTML), "https://example.org", path)
    assert read_files(tmp_path) == {"links.csv": MANIFEST_CSV.encode()}

    publish_manifest(
        pages(spark, "<p>Try again later</p>"), "https://example.org", path
    )
    assert read_files(tmp_path) == {"links.csv": b"Download Links,Platform Name\n"}


def test_selects_all_anchors_with_href_when_css_class_is_none(spark):
    assert (
        select_download_links(pages(spark, LISTING_HTML), css_class=None).count() == 7
    )


@pytest.mark.parametrize(
    "stop_prefix, reached", [("h", 3), ("H", 5), (None, 5), ("al", 0)]
)
def test_stop_prefix_excludes_first_match_and_all_later_entries(
    spark, tmp_path, stop_prefix, reached
):
    (tmp_path / "links.csv").write_text(MANIFEST_CSV)
    names = ["alpha.qa", "beta.net.7z", "big.com-Posts.7z", "hobby.qa", 'a&b, "c".txt ']
    sites_df = listed_sites(
        read_manifest(spark, str(tmp_path / "links.csv")), stop_prefix
    )
    assert to_multiset(sites_df) == to_multiset((name,) for name in names[:reached])
