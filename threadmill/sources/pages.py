"""Reader for stored listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from threadmill.operators.ordering import with_row_number
from threadmill.sources.filesystem import escape_glob
from threadmill.sources.tables import SCHEMAS


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from Parquet if ``path`` ends in ``.parquet``, otherwise from HTML files numbered in path order."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["listing_pages"]).parquet(escape_glob(path))
    files = spark.read.format("binaryFile").load(escape_glob(path))
    pages = files.select(
        col("path").alias("url"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )
    return with_row_number(pages, [], ["url"], "page_id").select(
        "page_id", *pages.columns
    )
