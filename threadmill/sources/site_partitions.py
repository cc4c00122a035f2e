"""Writers for outputs partitioned by site, using dynamic partition overwrite to leave other sites unchanged."""

import io

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from threadmill.session import tuned
from threadmill.sources.filesystem import glob, parse_partition_value
from threadmill.sources.named_files import write_binary_files
from threadmill.sources.tables import create_string_table


def write_sites(
    df: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> None:
    """Overwrite the site partitions present in ``df``. Only large sites are split into multiple files."""
    writer = df.hint("rebalance", "site").write.options(
        partitionOverwriteMode="dynamic", **options
    )
    # Per-file overhead dominates for small sites, so keep AQE from coalescing many of them into one task.
    with tuned(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"},
    ):
        writer.save(path, file_format, "overwrite", "site")


def _empty_parquet_bytes(df: DataFrame) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(to_arrow_schema(df.schema).empty_table(), buffer)
    return buffer.getvalue()


def replace_sites(df: DataFrame, sites: DataFrame, path: str) -> None:
    """Overwrite the partitions of ``sites`` in a Parquet table with ``df``, including sites that now have no rows.

    Dynamic partition overwrite skips partitions with no rows, so an extra job replaces their files with empty ones.
    """
    spark = df.sparkSession
    existing_paths = glob(spark, path, "site=*/*.parquet")
    write_sites(df, path)
    if not existing_paths:
        return
    relative_paths = ["/".join(file.split("/")[-2:]) for file in existing_paths]
    existing_files = create_string_table(
        spark,
        site=[parse_partition_value(file, "site") for file in existing_paths],
        name=relative_paths,
    )
    stale_files = existing_files.join(sites, "site", "left_semi").join(
        df.select("site").distinct(), "site", "left_anti"
    )
    write_binary_files(
        stale_files.withColumn("content", lit(_empty_parquet_bytes(df.drop("site")))),
        path,
    )
