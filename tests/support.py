"""Helpers for building small inputs and for comparing results."""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.samples import CSV_HEADER
from threadmill.sources.tables import SCHEMAS
from threadmill.statements import get_query_sql, with_shared_views

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with null."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of a table in ``SCHEMAS``."""
    return spark.createDataFrame(create_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table as Parquet and return the data directory. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(", ")]
    return to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns))


def read_stored_files(data_dir: str) -> dict[str, dict[str, bytes]]:
    """Return each site's XML files, reassembled from ``dump_lines`` with ``dump_files`` as the fallback."""
    lines_by_file = defaultdict(list)
    files_by_site = defaultdict(dict)
    for _, site, name, text in sorted(read_stored_rows(data_dir, "dump_lines")):
        lines_by_file[site, name].append(text)
    reassembled_files = [
        (*file_key, "\n".join(lines).encode())
        for file_key, lines in lines_by_file.items()
    ]
    for site, name, content in (
        read_stored_rows(data_dir, "dump_files") + reassembled_files
    ):
        files_by_site[site][name] = content
    return files_by_site


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-insensitive comparison that preserves duplicates."""
    return Counter(to_tuples(rows) if isinstance(rows, DataFrame) else rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query in DuckDB against the tables and their shared views, and return its rows."""
    return connect_duckdb(data_dir).sql(with_shared_views(sql)).fetchall()


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1.5e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(query: Callable, actual: pa.Table, data_dir: str) -> None:
    """Assert that a query result has the same column names, types and rows as its reference SQL."""
    expected = pa.table(connect_duckdb(data_dir).sql(get_query_sql(query)))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_files(root: Path) -> dict[str, bytes]:
    """Recursively read all files under a directory, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def read_report_rows(output_root: Path, report_name: str) -> list[dict]:
    """Read the rows of all stored reports with the given name."""
    part_files = (output_root / "_reports" / report_name).glob("*/part-*")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def read_exported_rows(root: Path) -> dict[str, list[str]]:
    """Return the sorted CSV lines for each site partition, asserting that every file starts with the header."""
    lines_by_site = {}
    for part_file in root.glob("site=*/*.csv"):
        header, *lines = part_file.read_text().splitlines()
        assert header == CSV_HEADER
        lines_by_site.setdefault(
            unquote(part_file.parent.name.removeprefix("site=")), []
        ).extend(lines)
    return {site: sorted(lines) for site, lines in lines_by_site.items()}


def parse_tags(tags: str | None) -> set[str]:
    return set(re.findall("[^<>|]+", tags or ""))
