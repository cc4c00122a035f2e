"""Query entry points that run the operators on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from threadmill.model import DUMP_FILES
from threadmill.operators import features, manifest, xml_documents, xml_lines
from threadmill.settings import DOWNLOAD_URL, STOP_PREFIX
from threadmill.sources.tables import read_dump, read_table


def vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count acceptance votes, upvotes and downvotes for each post that has votes."""
    return features.vote_counts(read_dump(spark, data_dir).votes)


def comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments for each post that has comments."""
    return features.comment_counts(read_dump(spark, data_dir).comments)


def badge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count badges for each user who has badges."""
    return features.badge_counts(read_dump(spark, data_dir).badges)


def posts_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its author's reputation, sign-up date and last access date."""
    dump = read_dump(spark, data_dir)
    joined = features.join_user_records(
        features.select_post_columns(dump.posts), features.authors(dump.users)
    )
    return features.select_feature_columns(joined)


def posts_with_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its vote counts, which are null if it has no votes."""
    dump = read_dump(spark, data_dir)
    joined = features.join_post_details(
        features.select_post_columns(dump.posts), features.vote_counts(dump.votes)
    )
    return features.select_feature_columns(joined)


def posts_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its comment count, which is null if it has no comments."""
    dump = read_dump(spark, data_dir)
    joined = features.join_post_details(
        features.select_post_columns(dump.posts), features.comment_counts(dump.comments)
    )
    return features.select_feature_columns(joined)


def posts_with_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its author's badge count, which is null if the author has no badges."""
    dump = read_dump(spark, data_dir)
    joined = features.join_author_details(
        features.select_post_columns(dump.posts), features.badge_counts(dump.badges)
    )
    return features.select_feature_columns(joined)


def xml_attribute_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each XML file's attributes, with counts of how often they are present and empty."""
    return xml_lines.discover_attributes(read_table(spark, data_dir, "dump_lines"))


def xml_extra_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from files other than the five standard dump files into attribute maps."""
    lines = read_table(spark, data_dir, "dump_lines")
    return xml_lines.parse_generic_records(
        lines.filter(~col("file_name").isin(DUMP_FILES))
    )


def xml_damage_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize malformed lines and lost bytes by file and parse error."""
    return xml_lines.summarize_parse_errors(read_table(spark, data_dir, "dump_lines"))


def xml_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every record attribute from whole XML files, regardless of layout."""
    return xml_documents.extract_document_attributes(
        read_table(spark, data_dir, "dump_files")
    )


def xml_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each whole XML file is well-formed and can be parsed line by line."""
    return xml_documents.check_documents(read_table(spark, data_dir, "dump_files"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing pages' links and their CSS classes, numbered in document order."""
    return manifest.page_links(read_table(spark, data_dir, "listing_pages"))


def download_link_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct download links, and the listing pages that contain them."""
    return manifest.select_download_links(
        read_table(spark, data_dir, "listing_pages")
    ).agg(
        count("*").alias("link_count"),
        count_distinct("href").alias("distinct_links"),
        count_distinct("page_id").alias("page_count"),
    )


def listing_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find download links added or removed between consecutive fetches of a listing page."""
    return manifest.detect_link_changes(read_table(spark, data_dir, "listing_pages"))


def manifest_before_stop(
    spark: SparkSession, data_dir: str, stop_prefix: str = STOP_PREFIX
) -> DataFrame:
    """Return the manifest entries preceding the first platform name that starts with ``stop_prefix``."""
    return manifest.entries_before_stop(
        read_table(spark, data_dir, "site_manifest"), stop_prefix
    )


def site_locations(
    spark: SparkSession, data_dir: str, stop_prefix: str = STOP_PREFIX
) -> DataFrame:
    """Return each listed site's archive URL and paths, and whether it precedes the ``stop_prefix`` cutoff."""
    entries = read_table(spark, data_dir, "site_manifest")
    return manifest.site_locations(
        entries, manifest.StorageRoots(DOWNLOAD_URL), stop_prefix
    )


def dump_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sites are listed, downloaded and extracted, and which of their files are missing."""
    lines, files = (
        read_table(spark, data_dir, name) for name in ("dump_lines", "dump_files")
    )
    entries = read_table(spark, data_dir, "site_manifest")
    archives = read_table(spark, data_dir, "dump_archives")
    return manifest.check_site_readiness(
        entries, archives, lines.unionByName(files, allowMissingColumns=True)
    )
