"""Readers for the Parquet tables in a data folder. Each is ``<name>.parquet``, either a single file or a folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadmill.model import DUMP_TABLES, Dump
from threadmill.sources.filesystem import escape_glob, glob

SCHEMAS = {
    "dump_lines": "line_id bigint, site string, file_name string, line_text string",
    "dump_files": "site string, file_name string, file_bytes binary",
    "dump_archives": "site string, archive_bytes binary",
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "site_manifest": "entry_no bigint, download_link string, platform_name string",
    **{table.stored_name: table.schema for table in DUMP_TABLES},
}
MAX_BATCH_BYTES = 16 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_dump(spark: SparkSession, data_dir: str) -> Dump:
    """Read the five loaded dump tables."""
    return Dump(lambda table: read_table(spark, data_dir, table.stored_name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    path = table_path(data_dir, name)
    # The file stream source accepts a folder or a glob pattern, but not the literal path of a single file.
    source = (
        escape_glob(path)
        if glob(spark, path, "*")
        else f"{escape_glob(data_dir)}/{{{name}}}.parquet"
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(source)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def create_string_table(spark: SparkSession, **columns: Sequence[str]) -> DataFrame:
    """Create a DataFrame of string columns from values on the driver, such as names or paths."""
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))
