"""End-to-end jobs exposed as queries over a data directory.

For jobs that take files as input, the stored lines, archives or manifest are first restored to files. All output is
written to a new scratch directory under the session's shared directory, and the result is read back from there.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, map_entries, sort_array, split

from threadmill.model import DUMP_FILES, FEATURE_INPUTS, POSTS
from threadmill.operators import features, xml_lines
from threadmill.operators.delivery import Delivery
from threadmill.operators.joins import make_site_filter
from threadmill.operators.manifest import listed_sites
from threadmill.operators.ordering import with_row_number
from threadmill.plans import convert, load, merge
from threadmill.plans.history import UserHistory
from threadmill.plans.site_export import SiteExport
from threadmill.settings import BASE_URL, LOADED_DUMP_DATE, NEWER_DUMP_DATE, STOP_PREFIX
from threadmill.sources import archives, csv_files, dump_folders
from threadmill.sources.java_functions import list_files
from threadmill.sources.tables import read_dump, read_table
from threadmill.workspace import run_concurrently, new_scratch_path


def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sites' posts with their author details and counts as one CSV dataset and return it."""
    return csv_files.write_features(
        features.post_features(read_dump(spark, data_dir)),
        new_scratch_path(spark, "export"),
    )


def _filter_dump_files(df: DataFrame) -> DataFrame:
    return df.filter(col("file_name").isin(DUMP_FILES))


def dump_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each complete site's XML files to CSV, skipping malformed lines."""
    work_dir = new_scratch_path(spark, "convert")
    dump_folders.write_dump_folders(
        _filter_dump_files(read_table(spark, data_dir, "dump_lines")), f"{work_dir}/xml"
    )
    convert.convert_dumps(spark, f"{work_dir}/xml", f"{work_dir}/csv", layout="lines")
    return csv_files.read_features(spark, f"{work_dir}/csv")


def whole_files_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each complete site's whole XML files to CSV, regardless of layout."""
    work_dir = new_scratch_path(spark, "convert")
    dump_folders.write_whole_files(
        _filter_dump_files(read_table(spark, data_dir, "dump_files")), f"{work_dir}/xml"
    )
    convert.convert_dumps(spark, f"{work_dir}/xml", f"{work_dir}/csv")
    return csv_files.read_features(spark, f"{work_dir}/csv")


def manifest_build(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Build the ordered manifest of download links from the listing pages, write it as CSV, and return it."""
    pages = read_table(spark, data_dir, "listing_pages")
    return convert.publish_manifest(
        pages, base_url, f"{new_scratch_path(spark, 'manifest')}/manifest.csv"
    )


def manifest_file_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored manifest through a CSV file and return its entries in order, as a batch job reads them."""
    path = f"{new_scratch_path(spark, 'manifest')}/manifest.csv"
    csv_files.write_manifest(read_table(spark, data_dir, "site_manifest"), path)
    return csv_files.read_manifest(spark, path)


def _prepare_manifest_reader(
    spark: SparkSession, data_dir: str, path: str, stop_prefix: str | None
) -> Callable[[str], DataFrame]:
    """Write the stored manifest to ``path`` and return a table reader filtered to the batch's sites and dump files."""
    csv_files.write_manifest(read_table(spark, data_dir, "site_manifest"), path)
    site_filter = make_site_filter(
        listed_sites(csv_files.read_manifest(spark, path), stop_prefix)
    )
    return lambda table_name: site_filter(
        _filter_dump_files(read_table(spark, data_dir, table_name))
    )


def _restore_xml_files(lines: DataFrame, whole_files: DataFrame, root: str) -> None:
    """Restore XML files from both tables. ``lines`` takes precedence when a file is in both."""
    whole_files_only = whole_files.join(
        lines.select(xml_lines.FILE_KEY).distinct(), xml_lines.FILE_KEY, "left_anti"
    )
    run_concurrently(
        lines.sparkSession,
        lambda: dump_folders.write_dump_folders(lines, root),
        lambda: dump_folders.write_whole_files(whole_files_only, root),
    )


def manifest_batch_to_csv(
    spark: SparkSession, data_dir: str, stop_prefix: str | None = STOP_PREFIX
) -> DataFrame:
    """Convert XML files to CSV for the manifest sites listed before the first ``stop_prefix`` match."""
    work_dir = new_scratch_path(spark, "batch")
    read_batch_table = _prepare_manifest_reader(
        spark, data_dir, f"{work_dir}/manifest.csv", stop_prefix
    )
    dump_folders.write_dump_folders(read_batch_table("dump_lines"), f"{work_dir}/xml")
    convert.convert_listed_dumps(
        spark,
        f"{work_dir}/manifest.csv",
        f"{work_dir}/xml",
        f"{work_dir}/csv",
        stop_prefix,
        "lines",
    )
    return csv_files.read_features(spark, f"{work_dir}/csv")


def _with_source_row_numbers(df: DataFrame) -> DataFrame:
    numbered = with_row_number(df, ["SourceId"], convert.SOURCE_ORDER, "row_no")
    return numbered.drop(*convert.SOURCE_ORDER).replace("", None)


def manifest_ordered_export(
    spark: SparkSession, data_dir: str, stop_prefix: str | None = STOP_PREFIX
) -> DataFrame:
    """Convert XML of any layout to one CSV file per manifest site before ``stop_prefix``, in source post order."""
    work_dir = new_scratch_path(spark, "batch")
    manifest_path, input_root, output_root = (
        f"{work_dir}/{name}" for name in ("manifest.csv", "xml", "csv")
    )
    read_batch_table = _prepare_manifest_reader(
        spark, data_dir, manifest_path, stop_prefix
    )
    _restore_xml_files(
        read_batch_table("dump_lines"), read_batch_table("dump_files"), input_root
    )
    return _with_source_row_numbers(
        convert.convert_listed_dumps(
            spark, manifest_path, input_root, output_root, stop_prefix, ordered=True
        ).written
    )


def xml_paths_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every XML file by path and return each record with all of its attributes sorted by name."""
    work_dir = new_scratch_path(spark, "files")
    _restore_xml_files(
        read_table(spark, data_dir, "dump_lines"),
        read_table(spark, data_dir, "dump_files"),
        f"{work_dir}/xml",
    )
    records = load.load_xml_files(
        spark, list(list_files(spark, f"{work_dir}/xml", 2, ".*")), f"{work_dir}/table"
    )
    path_segments = split("path", "/")
    sorted_attributes = sort_array(map_entries("attributes"))
    return records.select(
        element_at(path_segments, -2).alias("site"),
        element_at(path_segments, -1).alias("file_name"),
        "record_no",
        "recovered",
        sorted_attributes["key"].alias("attribute_names"),
        sorted_attributes["value"].alias("attribute_values"),
    )


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each stored archive and return its members, or the reason it was rejected."""
    work_dir = new_scratch_path(spark, "unpack")
    archives.write_archives(
        read_table(spark, data_dir, "dump_archives"), f"{work_dir}/7z"
    )
    return archives.unpack_archives(
        archives.list_archives(spark, f"{work_dir}/7z"), f"{work_dir}/xml"
    ).drop("path")


def archives_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archives of all listed sites and convert them to CSV."""
    work_dir = new_scratch_path(spark, "archives")
    manifest, stored_archives = (
        read_table(spark, data_dir, name) for name in ("site_manifest", "dump_archives")
    )
    archives.write_archives(
        make_site_filter(listed_sites(manifest))(stored_archives), f"{work_dir}/7z"
    )
    convert.convert_archives(
        manifest, f"{work_dir}/7z", f"{work_dir}/xml", f"{work_dir}/csv"
    )
    return csv_files.read_features(spark, f"{work_dir}/csv")


def features_in_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each complete site's features to one file in source post order and return the numbered rows."""
    delivery = Delivery.from_lines(
        read_table(spark, data_dir, "dump_lines"), FEATURE_INPUTS
    )
    return _with_source_row_numbers(
        convert.export_in_source_order(delivery, new_scratch_path(spark, "export"))
    )


def batch_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_prefix: str = STOP_PREFIX
) -> DataFrame:
    """Export sites up to ``stop_prefix``, resume in a second run, and return which run wrote each site."""
    dump = read_dump(spark, data_dir)
    manifest = read_table(spark, data_dir, "site_manifest")
    export = SiteExport(spark, new_scratch_path(spark, "export"))
    export.add_unfinished(dump, listed_sites(manifest, stop_prefix))
    export.add_unfinished(dump, listed_sites(manifest))
    return export.summary().drop("origin")


def site_output_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded tables, refresh the export from the newer dump, and return the origin of each site's rows."""
    export = SiteExport(spark, new_scratch_path(spark, "export"))
    delivery, _ = run_concurrently(
        spark,
        lambda: Delivery.from_lines(
            read_table(spark, data_dir, "dump_lines"), FEATURE_INPUTS
        ),
        lambda: export.add_unfinished(read_dump(spark, data_dir)),
    )
    export.refresh(delivery)
    return export.summary().drop("run_no")


def dump_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the XML files into five tables and return a report of loaded records, skipped lines and missing files."""
    work_dir = new_scratch_path(spark, "load")
    lines = read_table(spark, data_dir, "dump_lines")
    dump_folders.write_dump_folders(_filter_dump_files(lines), f"{work_dir}/xml")
    delivery = dump_folders.read_delivery(
        dump_folders.list_dump_files(spark, f"{work_dir}/xml"), layout="lines"
    )
    return load.load_tables(
        delivery, lines.select("site").distinct(), f"{work_dir}/tables"
    )


def features_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-site CSV export and load it into a table with timestamp and numeric columns."""
    work_dir = new_scratch_path(spark, "typed")
    convert.export_sites(read_dump(spark, data_dir), f"{work_dir}/csv")
    return load.load_typed_features(spark, f"{work_dir}/csv", f"{work_dir}/table")


def xml_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every well-formed record in the posts files, including the post body."""
    root = new_scratch_path(spark, "xml")
    lines = read_table(spark, data_dir, "dump_lines")
    dump_folders.write_dump_folders(
        lines.filter(col("file_name") == POSTS.file_name), root
    )
    post_lines = dump_folders.read_lines(
        dump_folders.list_dump_files(spark, root, [POSTS.file_name])
    )
    return xml_lines.records(
        post_lines.select("site", "line_text"), [*POSTS.columns, "Body"]
    )


def xml_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line that the XML reader skips to a quarantine table and return the table."""
    return load.quarantine_lines(
        read_table(spark, data_dir, "dump_lines"), new_scratch_path(spark, "quarantine")
    )


def current_post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for all sites, using a site's newer dump if it is complete and its loaded dump otherwise."""
    delivery = Delivery.from_lines(
        read_table(spark, data_dir, "dump_lines"), FEATURE_INPUTS
    )
    return features.post_features(
        merge.overlay_delivered_sites(read_dump(spark, data_dir), delivery)
    )


def dump_post_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that the newer dump adds, removes or changes."""
    return merge.diff_posts(
        read_dump(spark, data_dir).posts, read_table(spark, data_dir, "dump_lines")
    )


def dump_post_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer dump into the stored posts and return the result."""
    store = merge.PostStore(spark, new_scratch_path(spark, "posts"))
    store.initialize(read_dump(spark, data_dir).posts)
    store.merge(read_table(spark, data_dir, "dump_lines"))
    return store.table.read()


def vote_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored vote counts from the newer dump and return the result."""
    store = merge.VoteCountStore(spark, new_scratch_path(spark, "votes"))
    store.initialize(read_dump(spark, data_dir).votes)
    store.apply(read_table(spark, data_dir, "dump_lines"))
    return store.counts.read()


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user version in the loaded and newer dumps, with its validity period."""
    history = UserHistory(spark, new_scratch_path(spark, "history"))
    history.apply(read_dump(spark, data_dir).users, LOADED_DUMP_DATE)
    history.apply_lines(read_table(spark, data_dir, "dump_lines"), NEWER_DUMP_DATE)
    return history.read()
