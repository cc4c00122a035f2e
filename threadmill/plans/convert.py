"""Jobs that build a manifest from listing pages and convert archives or XML files to one CSV export per site.

No job loops over sites. All selected sites are processed in one query plan, with ``site`` in every key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from threadmill.model import DUMP_FILES, FEATURE_INPUTS, POSTS, Dump
from threadmill.operators.delivery import Delivery, find_complete_sites, expected_files
from threadmill.operators.features import (
    authors,
    select_feature_columns,
    join_features,
    select_post_columns,
    post_features,
)
from threadmill.operators.joins import filter_dump_by_sites, make_site_filter
from threadmill.operators.manifest import build_manifest, listed_sites
from threadmill.operators.xml_lines import FILE_KEY
from threadmill.plans.reports import log, publish_file_report, publish_report
from threadmill.sources import csv_files
from threadmill.sources.archives import list_archives, unpack_archives
from threadmill.sources.dump_folders import find_dumps, read_delivery
from threadmill.workspace import checkpoint, run_concurrently

ON_MISSING_MODES = ("skip", "fail", "empty")
SOURCE_ORDER = ["post_line", "user_line"]
_MAX_FILES_IN_ERROR = 20


@dataclass(frozen=True)
class ConversionResult:
    """The reports of a conversion and, if it is ordered, the ``written`` rows including the ``SOURCE_ORDER`` columns.

    ``skipped_lines`` is set for ordered and archive conversions. ``sites`` is set only for archive conversions.
    """

    written: DataFrame | None
    files: DataFrame
    skipped_lines: DataFrame | None = None
    sites: DataFrame | None = None


def publish_manifest(pages: DataFrame, base_url: str, path: str) -> DataFrame:
    """Write the download links from stored listing pages to a manifest file and return its entries."""
    manifest = checkpoint(build_manifest(pages, base_url))
    csv_files.write_manifest(manifest, path)
    log.info("manifest: %d download links (%s)", manifest.count(), path)
    return manifest


def export_sites(
    dump: Dump, output_root: str, empty_sites: DataFrame | None = None
) -> None:
    """Overwrite the export of each site with posts in ``dump``, and write a header-only CSV for ``empty_sites``."""
    write_tasks = [
        lambda: csv_files.write_site_features(post_features(dump), output_root)
    ]
    if empty_sites is not None:
        write_tasks.append(
            lambda: csv_files.write_empty_sites(empty_sites, output_root)
        )
    run_concurrently(dump.posts.sparkSession, *write_tasks)


def find_sites_without_posts(delivery: Delivery, sites: DataFrame) -> DataFrame:
    """Return the subset of ``sites`` that have no posts in the delivery."""
    nonempty_post_files = delivery.files.filter(
        (col("file_name") == POSTS.file_name) & (col("record_count") > 0)
    )
    return sites.join(nonempty_post_files, "site", "left_anti")


def _export_delivery(
    delivery: Delivery, sites: DataFrame, output_root: str, ordered: bool
) -> DataFrame | None:
    if ordered:
        return _write_in_source_order(delivery.dump, sites, output_root)
    return export_sites(
        delivery.dump, output_root, find_sites_without_posts(delivery, sites)
    )


def _publish_skipped_lines(delivery: Delivery, output_root: str) -> DataFrame:
    return publish_report(
        delivery.malformed_lines(), output_root, "skipped_lines", lines=count("*")
    )


def _require_all_files(files: DataFrame, sites: DataFrame) -> None:
    missing_files = (
        expected_files(sites).join(files, FILE_KEY, "left_anti").orderBy(FILE_KEY)
    )
    if sample_rows := missing_files.take(_MAX_FILES_IN_ERROR):
        names = ", ".join(f"{row.site}/{row.file_name}" for row in sample_rows)
        raise FileNotFoundError(
            f"{missing_files.count()} dump files are missing, starting with {names}"
        )


def convert_dumps(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    sites: DataFrame | None = None,
    layout: str = "auto",
    on_missing: str = "skip",
    ordered: bool = False,
) -> ConversionResult:
    """Export post features from the unpacked dumps in ``input_root``, optionally limited to ``sites``.

    ``on_missing`` controls how a site with a missing file is handled: ``skip`` excludes and reports the site, ``fail``
    raises before anything is written, and ``empty`` treats the file as having no records. An ``ordered`` export writes
    one ``<site>.csv`` per site in source post order. Otherwise each site gets a directory of files, avoiding a sort.
    """
    if on_missing not in ON_MISSING_MODES:
        raise ValueError(
            f"on_missing must be one of {ON_MISSING_MODES}, not {on_missing!r}"
        )
    files, sites = find_dumps(spark, input_root, sites)
    if on_missing == "fail":
        _require_all_files(files, sites)
    sites_to_convert = (
        files.select("site").distinct()
        if on_missing == "empty"
        else find_complete_sites(files)
    )
    delivery = read_delivery(files, sites_to_convert, layout, FEATURE_INPUTS)
    results = run_concurrently(
        spark,
        lambda: _export_delivery(delivery, sites_to_convert, output_root, ordered),
        lambda: publish_file_report(delivery.file_report(sites), output_root),
        lambda: _publish_skipped_lines(delivery, output_root) if ordered else None,
    )
    return ConversionResult(*results)


def convert_listed_dumps(
    spark: SparkSession,
    manifest_path: str,
    input_root: str,
    output_root: str,
    stop_prefix: str | None = None,
    layout: str = "auto",
    on_missing: str = "skip",
    ordered: bool = False,
) -> ConversionResult:
    """Convert the sites in a manifest file, stopping before the first name that starts with ``stop_prefix``."""
    sites = listed_sites(csv_files.read_manifest(spark, manifest_path), stop_prefix)
    return convert_dumps(
        spark, input_root, output_root, sites, layout, on_missing, ordered
    )


def _get_archive_statuses(
    sites: DataFrame, archives: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each site's outcome: ``converted``, ``absent``, ``unreadable``, ``unsafe`` or ``incomplete``."""
    is_complete = count_if(col("member_path").isin(DUMP_FILES)) == len(DUMP_FILES)
    status = F.max("status")
    outcome = (
        when(status != "ok", status)
        .when(is_complete, "converted")
        .otherwise("incomplete")
    )
    outcomes = (
        archives.select("site")
        .join(members, "site", "left")
        .groupBy("site")
        .agg(outcome.alias("outcome"))
    )
    return sites.join(outcomes, "site", "left").fillna({"outcome": "absent"})


def convert_archives(
    manifest: DataFrame,
    archive_root: str,
    unpack_root: str,
    output_root: str,
    stop_prefix: str | None = None,
    ordered: bool = False,
) -> ConversionResult:
    """Unpack and convert the archive of every listed site. An invalid archive is reported and affects no other site.

    Only members unpacked by this run are read, so stale files are never used in place of an invalid archive.
    """
    spark = manifest.sparkSession
    sites = checkpoint(listed_sites(manifest, stop_prefix))
    archives = make_site_filter(sites)(list_archives(spark, archive_root))
    members = unpack_archives(archives, unpack_root)
    files = members.select("site", col("member_path").alias("file_name"), "path")
    files = files.filter(col("file_name").isin(DUMP_FILES))
    sites_to_convert = find_complete_sites(files)
    delivery = read_delivery(files, sites_to_convert, inputs=FEATURE_INPUTS)
    outcomes = _get_archive_statuses(sites, archives, members)
    skipped_site_count = count_if(col("outcome") != "converted")
    results = run_concurrently(
        spark,
        lambda: _export_delivery(delivery, sites_to_convert, output_root, ordered),
        lambda: publish_file_report(
            delivery.file_report(delivery.sites()), output_root
        ),
        lambda: _publish_skipped_lines(delivery, output_root),
        lambda: publish_report(
            outcomes, output_root, "sites", {"set_aside": skipped_site_count}
        ),
    )
    return ConversionResult(*results)


def export_in_source_order(delivery: Delivery, output_root: str) -> DataFrame:
    """Write ``<site>.csv`` for each complete site, sorted by the source line of the post and then of the user.

    Returns the written rows, including the ``SOURCE_ORDER`` columns.
    """
    sites = find_complete_sites(delivery.files)
    return _write_in_source_order(
        filter_dump_by_sites(delivery.dump, sites), sites, output_root
    )


def _write_in_source_order(dump: Dump, sites: DataFrame, output_root: str) -> DataFrame:
    post_line, user_line = (col("line_id").alias(name) for name in SOURCE_ORDER)
    joined = join_features(
        select_post_columns(dump.posts, post_line), authors(dump.users, user_line), dump
    )
    features = checkpoint(select_feature_columns(joined, *SOURCE_ORDER))
    csv_files.write_site_files(features, SOURCE_ORDER, sites, output_root)
    return features
