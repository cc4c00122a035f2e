"""Read and write feature tables and manifests as standard CSV: header row, doubled quotes, no whitespace trimming.

The per-site exports write both the empty string and null as an empty field, which is read back as null.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    to_csv,
)

from threadmill.model import FEATURE_COLUMNS, FEATURE_SCHEMA
from threadmill.session import batched_file_listing
from threadmill.sources.filesystem import escape_glob, qualify_path
from threadmill.sources.named_files import write_ordered_files
from threadmill.sources.site_partitions import write_sites
from threadmill.sources.tables import create_string_table

# Maps manifest CSV headers to DataFrame column names.
MANIFEST_HEADER = {"Download Links": "download_link", "Platform Name": "platform_name"}

_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": "true",
    "multiLine": "true",
}


def _to_csv_line(columns: Sequence[str]) -> Column:
    return to_csv(struct(*columns), _WRITE_OPTIONS)


def write_features(features: DataFrame, path: str) -> DataFrame:
    """Write all sites as one new CSV dataset and return it. Empty strings are quoted to distinguish them from null."""
    features.select(FEATURE_COLUMNS).write.options(**_WRITE_OPTIONS).csv(
        path, header=True, emptyValue='""'
    )
    # Spark preserves a quoted empty field only if nullValue is non-empty, so use a sentinel that never occurs.
    return read_features(features.sparkSession, path, nullValue=uuid.uuid4().hex)


def write_site_features(features: DataFrame, root: str) -> None:
    """Write one CSV partition per site to ``<root>/site=<site>/``, overwriting that site's existing partition."""
    features_with_site = features.select(
        *FEATURE_COLUMNS, col("SourceId").alias("site")
    )
    write_sites(features_with_site, root, "csv", header=True, **_WRITE_OPTIONS)


def write_empty_sites(sites: DataFrame, root: str) -> None:
    """Overwrite the partitions of sites without posts with a header-only CSV."""
    headers = sites.select(*(lit(name).alias(name) for name in FEATURE_COLUMNS), "site")
    write_sites(headers, root, "csv", header=False)


def write_site_files(
    features: DataFrame, order_by: Sequence[str], sites: DataFrame, root: str
) -> None:
    """Write exactly one file ``<root>/<site>.csv`` for each of ``sites``, with rows sorted by ``order_by``."""
    lines = features.select(
        concat("SourceId", lit(".csv")).alias("name"),
        *order_by,
        _to_csv_line(FEATURE_COLUMNS).alias("text")
    )
    file_names = sites.select(concat("site", lit(".csv")).alias("name"))
    write_ordered_files(lines, order_by, root, ",".join(FEATURE_COLUMNS), file_names)


def read_features(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Read a feature export in any layout: a single dataset, one partition per site, or one file per site."""
    reader = spark.read.schema(FEATURE_SCHEMA).options(
        **_READ_OPTIONS, lineSep="\n", mode="FAILFAST", **options
    )
    with batched_file_listing(spark):
        return reader.csv(escape_glob(root), recursiveFileLookup=True)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write a manifest as a single file sorted by ``entry_no``, overwriting any existing file."""
    spark = manifest.sparkSession
    parent_dir, _, file_name = qualify_path(spark, path).rpartition("/")
    csv_line = _to_csv_line(list(MANIFEST_HEADER.values()))
    lines = manifest.select(
        lit(file_name).alias("name"), "entry_no", csv_line.alias("text")
    )
    write_ordered_files(
        lines,
        ["entry_no"],
        parent_dir,
        ",".join(MANIFEST_HEADER),
        create_string_table(spark, name=[file_name]),
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest file by header name. Multiline CSV is not splittable, so row order is preserved."""
    entries = spark.read.options(**_READ_OPTIONS).csv(escape_glob(path))
    columns = [col(header).alias(name) for header, name in MANIFEST_HEADER.items()]
    return entries.select(
        (monotonically_increasing_id() + 1).alias("entry_no"), *columns
    )
