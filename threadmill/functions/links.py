"""Extract anchors from HTML pages and derive site names and paths from download links."""

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    concat,
    lit,
    replace,
    substring_index,
)

# CSS class of the download links on a listing page, and the file suffix of the site archives listed there.
DOWNLOAD_CLASS = "stealth download-pill"
ARCHIVE_SUFFIX = ".com.7z"

_LONG_NUMERIC_CHARREF = re.compile(r"&#([0-9]{8,})")


def shorten_numeric_charrefs(html: str) -> str:
    """Truncate long numeric character references, since the standard library parser fails on thousands of digits.

    Decoding is unaffected: leading zeros are insignificant, and eight digits already exceed the Unicode range.
    """
    return _LONG_NUMERIC_CHARREF.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )


class _AnchorCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.anchors: list[tuple[str, str | None]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag != "a":
            return
        attributes = {name: value or "" for name, value in attrs}
        if "href" in attributes:
            css_class = (
                " ".join(attributes["class"].split()) if "class" in attributes else None
            )
            self.anchors.append((attributes["href"], css_class))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat an unknown ``<![...]>`` section as a comment instead of failing the whole page."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


def extract_anchors(html: str | None) -> list[tuple[str, str | None]]:
    """Return ``(href, class)`` for every anchor with an ``href``, ignoring comments, scripts and styles."""
    collector = _AnchorCollector()
    collector.feed(shorten_numeric_charrefs(html or ""))
    collector.close()
    return collector.anchors


def _extract_anchors_batch(pages: pa.Array) -> pa.Array:
    anchor_type = pa.struct([("href", pa.string()), ("css_class", pa.string())])
    return pa.array(
        [extract_anchors(page.as_py()) for page in pages], pa.list_(anchor_type)
    )


def anchors(html_col: str) -> Column:
    """Extract the anchors of an HTML column as an array of ``(href, css_class)`` structs in document order."""
    return arrow_udf(
        _extract_anchors_batch, "array<struct<href: string, css_class: string>>"
    )(html_col)


def extract_download_hrefs(html_col: str, css_class: str = DOWNLOAD_CLASS) -> Column:
    """Return the distinct hrefs of a page's download anchors."""
    return array_distinct(
        F.filter(anchors(html_col), lambda anchor: anchor["css_class"] == css_class)[
            "href"
        ]
    )


def download_link(base_url: str, href: Column) -> Column:
    """Concatenate the base URL and the href as is, without URL resolution."""
    return concat(lit(base_url), href)


def platform_name(link: Column) -> Column:
    """Return the last path segment of a link with ``ARCHIVE_SUFFIX`` removed. Other suffixes are preserved."""
    return replace(substring_index(link, "/", -1), lit(ARCHIVE_SUFFIX))


def site_path(root: str, site: Column, suffix: str = "") -> Column:
    """Build ``<root>/<site><suffix>``, where ``root`` is a URL or a directory."""
    return concat(lit(root.rstrip("/") + "/"), site, lit(suffix))
