"""Build a download manifest from listing pages and select the sites for a batch.

Pages have the columns ``page_id``, ``url``, ``fetched_at`` and ``html``. A manifest has the columns ``entry_no`` (the
sort key), ``download_link`` and ``platform_name``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    nullif,
    posexplode,
    size,
    stack,
    struct,
    when,
)

from threadmill.functions import links
from threadmill.model import DUMP_FILES
from threadmill.operators.joins import union_by_name
from threadmill.operators.ordering import with_row_number
from threadmill.operators.tasks import repartition_small_scan
from threadmill.workspace import checkpoint


@dataclass(frozen=True)
class StorageRoots:
    """Base download URL and root directories for archives, extracted files and exports."""

    download_url: str
    archives: str = "../ZippedFiles"
    unpacked: str = "../UnzippedFiles"
    output: str = "../Output"


def page_links(pages: DataFrame) -> DataFrame:
    """Extract each page's links and their CSS classes, numbered in document order."""
    anchors = repartition_small_scan(pages.select("page_id", "html")).select(
        "page_id", posexplode(links.anchors("html"))
    )
    return anchors.select(
        "page_id",
        (col("pos").cast("bigint") + 1).alias("link_no"),
        "col.href",
        "col.css_class",
    )


def select_download_links(
    pages: DataFrame, css_class: str | None = links.DOWNLOAD_CLASS
) -> DataFrame:
    """Return links whose class attribute exactly matches ``css_class``, or all links if it is None."""
    all_links = page_links(pages)
    return (
        all_links
        if css_class is None
        else all_links.filter(col("css_class") == css_class)
    )


def build_manifest(
    pages: DataFrame, base_url: str, css_class: str | None = links.DOWNLOAD_CLASS
) -> DataFrame:
    """Build one entry per download link, including duplicates, numbered by page and then by document order."""
    entries = with_row_number(
        checkpoint(select_download_links(pages, css_class)),
        [],
        ["page_id", "link_no"],
        "entry_no",
    )
    link = links.download_link(base_url, col("href"))
    return entries.select(
        "entry_no",
        "page_id",
        link.alias("download_link"),
        links.platform_name(link).alias("platform_name"),
    )


def detect_link_changes(pages: DataFrame) -> DataFrame:
    """Find download links added or removed between consecutive fetches of the same URL.

    A fetch with no download links is treated as an error page and skipped, rather than as removing every link.
    """
    parsed = repartition_small_scan(pages).select(
        "url",
        "page_id",
        "fetched_at",
        links.extract_download_hrefs("html").alias("hrefs"),
    )
    listings = checkpoint(parsed).filter(size("hrefs") > 0)
    fetches = with_row_number(listings, ["url"], ["fetched_at", "page_id"], "fetch_no")
    previous_fetches = fetches.select(
        "url",
        (col("fetch_no") + 1).alias("fetch_no"),
        col("page_id").alias("previous_page_id"),
        col("hrefs").alias("previous_hrefs"),
    )
    added = array_except("hrefs", "previous_hrefs")
    removed = array_except("previous_hrefs", "hrefs")
    changes = stack(lit(2), lit("added"), added, lit("removed"), removed).alias(
        "change_type", "changed"
    )
    return (
        fetches.join(previous_fetches, ["fetch_no", "url"])
        .select("url", "page_id", "previous_page_id", changes)
        .select(
            "url",
            "page_id",
            "previous_page_id",
            explode("changed").alias("href"),
            "change_type",
        )
    )


def _has_platform_name() -> Column:
    return col("platform_name") != ""


def _is_before_stop(manifest: DataFrame, stop_prefix: str | None) -> Column:
    """Return a predicate for entries preceding the first platform name that starts with ``stop_prefix``."""
    if not stop_prefix:
        return lit(True)
    stop_entry_no = (
        manifest.filter(col("platform_name").startswith(stop_prefix))
        .select(F.min("entry_no"))
        .scalar()
    )
    return coalesce(col("entry_no") < stop_entry_no, lit(True))


def entries_before_stop(manifest: DataFrame, stop_prefix: str | None) -> DataFrame:
    """Drop the first entry whose platform name starts with ``stop_prefix`` and all entries after it."""
    return manifest.filter(_is_before_stop(manifest, stop_prefix))


def listed_sites(manifest: DataFrame, stop_prefix: str | None = None) -> DataFrame:
    """Return the distinct sites that a batch processes for this manifest."""
    named_entries = entries_before_stop(manifest, stop_prefix).filter(
        _has_platform_name()
    )
    return named_entries.select(col("platform_name").alias("site")).distinct()


def site_locations(
    manifest: DataFrame, roots: StorageRoots, stop_prefix: str | None = None
) -> DataFrame:
    """Return each listed site's archive URL and paths, and whether it precedes the ``stop_prefix`` cutoff.

    The manifest link takes precedence, because a URL built from the site name is wrong for archives with a
    different suffix.
    """
    first_entries = (
        with_row_number(manifest, [], ["entry_no"], "position")
        .filter(_has_platform_name())
        .groupBy(col("platform_name").alias("site"))
        .agg(F.min(struct("entry_no", "position", "download_link")).alias("first"))
        .select("site", "first.*")
    )
    site = col("site")
    built_url = links.site_path(roots.download_url, site, links.ARCHIVE_SUFFIX)
    return first_entries.select(
        site,
        (col("position") - 1).alias("list_position"),
        _is_before_stop(manifest, stop_prefix).alias("selected"),
        built_url.alias("built_url"),
        coalesce(nullif("download_link", lit("")), built_url).alias("archive_url"),
        links.site_path(roots.archives, site, ".7z").alias("archive_path"),
        links.site_path(roots.unpacked, site).alias("extract_dir"),
        links.site_path(roots.output, site, ".csv").alias("output_path"),
    )


def check_site_readiness(
    manifest: DataFrame, archives: DataFrame, files: DataFrame
) -> DataFrame:
    """Report each known site's manifest entry count, archive availability and missing files.

    ``archives`` requires a ``site`` column, and ``files`` requires ``site`` and ``file_name``. Duplicates are allowed.
    """
    site_records = union_by_name(
        manifest.filter(_has_platform_name()).select(
            col("platform_name").alias("site"), lit(True).alias("listed")
        ),
        archives.select("site", lit(True).alias("archived")),
        files.select("site", "file_name"),
    )
    missing_files = [
        when(count_if(col("file_name") == name) == 0, name) for name in DUMP_FILES
    ]
    sites = site_records.groupBy("site").agg(
        count("listed").alias("manifest_entries"),
        (count("archived") > 0).alias("has_archive"),
        concat_ws(",", *missing_files).alias("missing_files"),
    )
    return sites.withColumn(
        "ready", (col("manifest_entries") > 0) & (col("missing_files") == "")
    )
