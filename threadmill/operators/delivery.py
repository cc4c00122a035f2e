"""Parse a delivery (the XML files for any number of sites) once and store it as a single narrow table.

The XML is by far the largest input, and most of it is text that no table needs. Tables, reports and quarantine outputs
are therefore all derived from the parsed copy instead of rescanning the XML.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, when

from threadmill.functions.xml import ENVELOPE, MALFORMED, RECORD
from threadmill.model import ALL_INPUTS, DUMP_ATTRIBUTES, DUMP_FILES, Dump, DumpTable
from threadmill.operators.xml_lines import (
    FILE_KEY,
    parse_lines,
    records,
    with_line_numbers,
)
from threadmill.workspace import checkpoint, materialize

Inputs = Mapping[str, Sequence[str]]


def parse_table_records(lines: DataFrame, table: DumpTable) -> DataFrame:
    """Parse one table's records directly from XML lines, returning its columns and ``line_id``."""
    table_lines = lines.filter(col("file_name") == table.file_name).select(
        "site", "line_id", "line_text"
    )
    return records(table_lines, list(table.columns)).toDF(
        "site", "line_id", *table.columns.values()
    )


def parse_dump_lines(lines: DataFrame, inputs: Inputs = ALL_INPUTS) -> DataFrame:
    """Parse the lines of the five dump files. A file's attributes that are not listed in ``inputs`` are null."""
    dump_lines = lines.filter(col("file_name").isin(DUMP_FILES))

    def null_unless_requested(attribute: str) -> Column:
        files = [
            file_name
            for file_name, attributes in inputs.items()
            if attribute in attributes
        ]
        return when(col("file_name").isin(files), col(attribute))

    omitted = {
        name
        for file_name in DUMP_FILES
        for name in ALL_INPUTS[file_name]
        if name not in inputs[file_name]
    }
    return parse_lines(dump_lines, DUMP_ATTRIBUTES).withColumns(
        {name: null_unless_requested(name) for name in omitted}
    )


def select_table_rows(parsed: DataFrame, table: DumpTable) -> DataFrame:
    """Select one table's rows from the parsed lines, including ``line_id``."""
    table_rows = parsed.filter(
        (col("file_name") == table.file_name) & (col("kind") == RECORD)
    )
    columns = [
        col(attribute).alias(column) for attribute, column in table.columns.items()
    ]
    return table_rows.select("site", *columns, "line_id")


def select_malformed_rows(parsed: DataFrame) -> DataFrame:
    """Select the malformed lines, including their raw text."""
    return parsed.filter(col("kind") == MALFORMED).select(
        *FILE_KEY, "line_id", "raw_text"
    )


def line_counts(parsed: DataFrame) -> DataFrame:
    """Return ``record_count``, ``envelope_count`` and ``malformed_count`` for each non-empty file."""
    counts = [
        count_if(col("kind") == kind).alias(f"{kind}_count")
        for kind in (RECORD, ENVELOPE, MALFORMED)
    ]
    return parsed.groupBy(FILE_KEY).agg(*counts)


def expected_files(sites: DataFrame) -> DataFrame:
    """Return a row for each of the five files expected per site."""
    return sites.select("site", explode(lit(DUMP_FILES)).alias("file_name"))


def find_complete_sites(files: DataFrame) -> DataFrame:
    """Return the sites that have all five dump files. ``files`` must have one row per file."""
    file_counts = (
        files.filter(col("file_name").isin(DUMP_FILES)).groupBy("site").count()
    )
    return file_counts.filter(col("count") == len(DUMP_FILES)).select("site")


@dataclass(frozen=True)
class Delivery:
    """A parsed delivery: ``parsed`` has one row per line, ``files`` one row per file with record and malformed counts.

    A file that is present but was not read has null counts.
    """

    parsed: DataFrame
    files: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame, inputs: Inputs = ALL_INPUTS) -> "Delivery":
        """Parse a DataFrame of lines. A file counts as present if it has at least one line."""
        parsed = materialize(parse_dump_lines(lines, inputs), "parsed")
        return cls(parsed, checkpoint(line_counts(parsed)))

    @property
    def dump(self) -> Dump:
        return Dump(lambda table: select_table_rows(self.parsed, table))

    def sites(self) -> DataFrame:
        """Return the sites that have at least one of the five files."""
        return self.files.select("site").distinct()

    def malformed_lines(self) -> DataFrame:
        """Return every malformed line with its file and line number."""
        return with_line_numbers(
            select_malformed_rows(self.parsed), self.parsed
        ).select(*FILE_KEY, "line_no", "raw_text")

    def file_report(self, sites: DataFrame) -> DataFrame:
        """Report each expected file of ``sites`` as ``loaded``, ``skipped`` (along with its site) or ``missing``."""
        status = when(col("record_count").isNull(), "skipped").otherwise("loaded")
        present_files = self.files.select(
            *FILE_KEY, status.alias("status"), "record_count", "malformed_count"
        )
        return (
            expected_files(sites)
            .join(present_files, FILE_KEY, "left")
            .fillna({"status": "missing"})
        )
