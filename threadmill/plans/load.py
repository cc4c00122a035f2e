"""Jobs that load XML dumps and CSV exports into Parquet tables partitioned by site."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    when,
)

from threadmill.functions.values import as_number, as_time
from threadmill.model import DUMP_TABLES, FEATURE_COLUMNS, DumpTable
from threadmill.operators.delivery import Delivery
from threadmill.operators.xml_lines import find_rejected_lines
from threadmill.plans.reports import publish_file_report, publish_report
from threadmill.sources.csv_files import read_features
from threadmill.sources.filesystem import escape_glob
from threadmill.sources.site_partitions import replace_sites, write_sites
from threadmill.sources.tables import table_path
from threadmill.sources.xml_files import read_xml_files
from threadmill.workspace import run_concurrently

TYPED_COLUMNS = {
    "CreationDate": as_time,
    "UserDate": as_time,
    "LastAccess": as_time,
    "Reputation": as_number,
    "ViewCount": as_number,
}


def load_tables(delivery: Delivery, sites: DataFrame, data_dir: str) -> DataFrame:
    """Load a delivery into the five tables in ``data_dir`` and return the file report for ``sites``.

    Each delivered site's partition is overwritten in every table, including the ``malformed_lines`` quarantine table.
    A site with none of the five files is reported but not modified.
    """
    delivered_sites = delivery.sites()

    def write_table(table: DumpTable) -> None:
        df = delivery.dump.read(table).select(table.column_names)
        replace_sites(df, delivered_sites, table_path(data_dir, table.stored_name))

    def write_quarantine() -> None:
        replace_sites(
            delivery.malformed_lines(),
            delivered_sites,
            table_path(data_dir, "malformed_lines"),
        )

    run_concurrently(
        sites.sparkSession,
        write_quarantine,
        *(partial(write_table, table) for table in DUMP_TABLES)
    )
    return publish_file_report(delivery.file_report(sites), data_dir)


def load_xml_files(spark: SparkSession, paths: Sequence[str], path: str) -> DataFrame:
    """Load records from arbitrary XML files into a new Parquet table, report skipped lines, and return the table."""
    parsed = read_xml_files(spark, paths)
    parsed.records.write.parquet(path)
    publish_report(parsed.skipped_lines, path, "skipped_lines", {"lines": count("*")})
    return spark.read.schema(parsed.records.schema).parquet(escape_glob(path))


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write every line that is not a valid record to a new Parquet table and return the table."""
    rejected = find_rejected_lines(lines)
    rejected.hint("rebalance").write.parquet(path)
    return lines.sparkSession.read.schema(rejected.schema).parquet(escape_glob(path))


def load_typed_features(spark: SparkSession, export_root: str, path: str) -> DataFrame:
    """Load a CSV export into a table with timestamp and numeric columns and return the table.

    Values that cannot be cast become null; the ``conversion`` report counts them per column.
    """
    features = read_features(spark, export_root)
    casts = {name: cast_fn(name) for name, cast_fn in TYPED_COLUMNS.items()}
    cast_errors = [
        when(col(name).isNotNull() & value.isNull(), name)
        for name, value in casts.items()
    ]
    typed_df = features.withColumns(
        {
            **casts,
            "unconverted": array_compact(array(*cast_errors)),
            "site": col("SourceId"),
        }
    )
    write_sites(typed_df, path)

    table = spark.read.schema(typed_df.schema).parquet(escape_glob(path))
    error_counts = table.agg(
        *(
            count_if(array_contains("unconverted", name)).alias(name)
            for name in TYPED_COLUMNS
        )
    )
    report = error_counts.unpivot([], list(TYPED_COLUMNS), "column_name", "unconverted")
    publish_report(report, path, "conversion", {"unconverted": F.sum("unconverted")})
    return table.select(FEATURE_COLUMNS)
