"""Parse records from whole XML files of any layout, given as ``site``, ``file_name`` and ``file_bytes`` columns.

In a well-formed file, the records are the direct children of the root element. Malformed files fall back to
line-by-line parsing, which keeps the lines that are valid records on their own.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer

from threadmill.functions.xml import is_well_formed, line_record, iter_root_children
from threadmill.operators.tasks import flat_map, repartition_small_scan

_CHUNK_BYTES = 1 << 20


def _parse_root_children(content: bytes) -> Iterator[dict[str, str]]:
    return iter_root_children(
        content[start : start + _CHUNK_BYTES]
        for start in range(0, len(content), _CHUNK_BYTES)
    )


def _parse_line_records(content: bytes) -> Iterator[dict[str, str]]:
    return (
        record
        for record in map(line_record, content.splitlines())
        if record is not None
    )


def _enumerate_records(site: str, file_name: str, content: bytes) -> Iterator[tuple]:
    records = (
        _parse_root_children(content)
        if is_well_formed(content)
        else _parse_line_records(content)
    )
    for record_no, attributes in enumerate(records, start=1):
        yield site, file_name, record_no, attributes


def _count_records(site: str, file_name: str, content: bytes) -> Iterator[tuple]:
    well_formed = is_well_formed(content)
    child_count = sum(1 for _ in _parse_root_children(content)) if well_formed else None
    yield site, file_name, well_formed, child_count, sum(
        1 for _ in _parse_line_records(content)
    )


def document_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with its position in the file and a map of its attributes."""
    return flat_map(
        repartition_small_scan(files.select("site", "file_name", "file_bytes")),
        _enumerate_records,
        "site string, file_name string, record_no bigint, attributes map<string, string>",
    )


def extract_document_attributes(files: DataFrame) -> DataFrame:
    """Return one row per record attribute. A record with no attributes yields one row with an empty attribute name."""
    attribute = explode_outer("attributes").alias("attribute_name", "attribute_value")
    return (
        document_records(files)
        .select("site", "file_name", "record_no", attribute)
        .fillna({"attribute_name": ""})
    )


def check_documents(files: DataFrame) -> DataFrame:
    """Check whether each file is well-formed and whether line-by-line parsing yields the same record count."""
    counts = flat_map(
        repartition_small_scan(files.select("site", "file_name", "file_bytes")),
        _count_records,
        "site string, file_name string, well_formed boolean, document_records bigint, line_records bigint",
    )
    return counts.withColumn(
        "counts_differ", col("document_records") != col("line_records")
    )
