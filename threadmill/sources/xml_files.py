"""Read records with all their attributes from arbitrary XML files, regardless of file name, size or layout."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadmill.functions.xml import RECORD
from threadmill.operators.delivery import select_malformed_rows
from threadmill.operators.joins import lookup_join
from threadmill.operators.xml_layouts import with_layout_flags
from threadmill.operators.xml_lines import (
    FILE_KEY,
    parse_all_attributes,
    with_line_numbers,
)
from threadmill.sources.dump_folders import read_lines, reparse_nonstandard_layouts
from threadmill.sources.filesystem import is_scannable, qualify_path, qualify_paths
from threadmill.sources.named_files import copy_files
from threadmill.sources.tables import create_string_table
from threadmill.workspace import materialize, new_scratch_path


@dataclass(frozen=True)
class XmlFiles:
    """The result of parsing a set of XML files.

    ``records`` has the columns ``path``, ``record_no``, ``recovered`` and ``attributes`` (a map).
    ``skipped_lines`` has the ``path``, ``line_no`` and ``raw_text`` of each malformed line in corrupt files.
    """

    records: DataFrame
    skipped_lines: DataFrame


def _resolve_readable_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Map each input path (``given``) to a ``path`` to scan, copying files whose names Spark cannot open."""
    copy_dir = qualify_path(spark, new_scratch_path(spark, "xml-copies"))
    input_paths = qualify_paths(spark, paths)
    scan_paths = [
        path if is_scannable(path) else f"{copy_dir}/{index}.xml"
        for index, path in enumerate(input_paths)
    ]
    folders, names = (
        [path.rpartition("/")[index] for path in scan_paths] for index in (0, 2)
    )
    files = create_string_table(
        spark, given=input_paths, path=scan_paths, site=folders, file_name=names
    )
    if scan_paths != input_paths:
        copy_files(
            files.filter("path != given")
            .select("given", "file_name")
            .toDF("path", "name"),
            copy_dir,
        )
    return files


def read_xml_files(spark: SparkSession, paths: Sequence[str]) -> XmlFiles:
    """Parse the XML files at ``paths``, ignoring duplicate paths.

    The records of a well-formed file are the root's child elements. Any other file is marked ``recovered``, and its
    records are the lines that parse as standalone records. Files with one record per line are read in parallel splits.
    """
    files = _resolve_readable_paths(spark, paths)
    parsed = materialize(
        parse_all_attributes(with_layout_flags(read_lines(files, whole_folder=True))),
        "parsed",
    )
    parsed, well_formed = reparse_nonstandard_layouts(
        parsed,
        files,
        lambda record: [record],
        "attributes map<string, string>",
        whole_folder=True,
    )
    path_lookup = files.select(*FILE_KEY, col("given").alias("path"))
    file_status = path_lookup.join(
        well_formed.withColumn("recovered", lit(False)), FILE_KEY, "left"
    ).fillna(True)

    record_rows = parsed.filter(col("kind") == RECORD).select(
        *FILE_KEY, "line_id", "attributes"
    )
    records = with_line_numbers(
        lookup_join(record_rows, materialize(file_status, "xml-files"), FILE_KEY),
        record_rows,
    )
    skipped = with_line_numbers(
        lookup_join(select_malformed_rows(parsed), path_lookup, FILE_KEY), parsed
    )
    return XmlFiles(
        records.select(
            "path", col("line_no").alias("record_no"), "recovered", "attributes"
        ),
        skipped.select("path", "line_no", "raw_text"),
    )
