"""Parse XML that is written one record per line.

Lines are parsed independently, so files of any size are read in parallel and a malformed line does not affect other
lines. Each line is classified as

* ``record`` if it is a single well-formed element that is named ``row`` or has attributes,
* ``envelope`` if it is blank, an XML declaration or a bare root tag,
* ``malformed`` otherwise.

The operators take a DataFrame with the columns ``site``, ``file_name``, ``line_id`` (the sort key) and ``line_text``.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_replace,
    shiftright,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from threadmill.functions.line_batch import LineBatch
from threadmill.functions.xml import MALFORMED, RECORD, get_parse_error
from threadmill.operators.joins import lookup_join
from threadmill.operators.ordering import with_running_totals
from threadmill.workspace import checkpoint

FILE_KEY = ["site", "file_name"]


def _map_lines(
    lines: DataFrame,
    extract: Callable[[LineBatch], list[pa.Array]],
    fields: Sequence[StructField],
) -> DataFrame:
    """Replace ``line_text`` with ``kind``, ``raw_text`` and the columns that ``extract`` returns for each batch."""
    passthrough_schema = lines.drop("line_text").schema
    schema = StructType(
        [
            *passthrough_schema,
            StructField("kind", StringType()),
            StructField("raw_text", StringType()),
            *fields,
        ]
    )
    column_names = schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_cols, text, is_valid_utf8 = batch.columns
            parsed = LineBatch(text, is_valid_utf8)
            kinds = parsed.kinds()
            raw_text = pc.if_else(pc.equal(kinds, RECORD), None, text)
            yield pa.RecordBatch.from_arrays(
                [*passthrough_cols, kinds, raw_text, *extract(parsed)], column_names
            )

    sanitized_lines = lines.select(
        *passthrough_schema.names,
        make_valid_utf8("line_text"),
        F.is_valid_utf8("line_text"),
    )
    return sanitized_lines.mapInArrow(parse_batches, schema)


def parse_lines(lines: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Parse each line into ``kind``, ``raw_text`` (null for records) and one column per attribute."""
    fields = [StructField(attribute, StringType()) for attribute in attributes]
    return _map_lines(
        lines,
        lambda batch: [batch.values(attribute) for attribute in attributes],
        fields,
    )


def records(lines: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the record lines with one string column per attribute. Missing attributes are null."""
    # Use positional names until the end, because an attribute name could collide with a column such as ``kind``.
    fields = [
        StructField(f"_{index}", StringType()) for index in range(len(attributes))
    ]
    parsed = _map_lines(
        lines,
        lambda batch: [batch.values(attribute) for attribute in attributes],
        fields,
    )
    record_lines = parsed.filter(col("kind") == RECORD).drop("kind", "raw_text")
    return record_lines.toDF(*lines.drop("line_text").columns, *attributes)


def with_line_numbers(selected_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each selected line's 1-based position among all ``lines`` of its file.

    To avoid sorting the lines, each block of 64 consecutive IDs is packed into a bitmap word with one bit per line,
    and positions are computed by counting set bits.
    """
    word_no = shiftright("line_id", 6).alias("word_no")
    bit_no = pmod("line_id", lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_no)
    bitmaps = lines.groupBy(*FILE_KEY, word_no).agg(bit_or(bit_mask).alias("bits"))
    running_counts = with_running_totals(
        bitmaps, FILE_KEY, ["word_no"], lines_so_far=bit_count("bits")
    )
    remaining_in_word = bit_count(
        call_function("shiftrightunsigned", col("bits"), bit_no)
    )
    joined = lookup_join(
        selected_lines.select("*", word_no), running_counts, ["word_no", *FILE_KEY]
    )
    return joined.select(
        *selected_lines.columns,
        (col("lines_so_far") - remaining_in_word + 1).alias("line_no"),
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return each non-record line with its file, line number, kind and text."""
    rejected_lines = parse_lines(lines).filter(col("kind") != RECORD)
    return with_line_numbers(rejected_lines, lines).select(
        *FILE_KEY,
        "line_no",
        "kind",
        regexp_replace("raw_text", "^\ufeff", "").alias("raw_text"),
    )


def _classify_parse_errors(texts: pa.Array) -> pa.Array:
    return pa.array([get_parse_error(text.as_py()) for text in texts], pa.string())


def summarize_parse_errors(lines: DataFrame) -> DataFrame:
    """Group malformed lines by file and parse error, reporting the line count, lost bytes and first line ID."""
    malformed = parse_lines(lines).filter(col("kind") == MALFORMED)
    return (
        malformed.withColumn(
            "cause", arrow_udf(_classify_parse_errors, "string")("raw_text")
        )
        .groupBy(*FILE_KEY, "cause")
        .agg(
            count("*").alias("line_count"),
            F.sum(octet_length("raw_text")).alias("lost_bytes"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def discover_attributes(lines: DataFrame) -> DataFrame:
    """List each file's attributes, with counts of the records where they are present and where they are empty.

    Records are pre-aggregated by their attribute name lists, so only the few distinct lists per file are exploded.
    """
    fields = [
        StructField(name, ArrayType(StringType())) for name in ("present", "empty")
    ]
    parsed = _map_lines(
        lines.select(*FILE_KEY, "line_text"),
        lambda batch: [batch.names(), batch.names(only_empty=True)],
        fields,
    )
    schema_counts = checkpoint(
        parsed.filter(col("kind") == RECORD)
        .groupBy(*FILE_KEY, "present", "empty")
        .count()
    )
    is_empty = array_contains("empty", col("attribute_name"))
    attribute_counts = (
        schema_counts.withColumn("attribute_name", explode("present"))
        .groupBy(*FILE_KEY, "attribute_name")
        .agg(
            F.sum("count").alias("present_count"),
            F.sum(when(is_empty, col("count")).otherwise(0)).alias("empty_count"),
        )
    )
    return lookup_join(
        attribute_counts,
        schema_counts.groupBy(FILE_KEY).agg(F.sum("count").alias("file_records")),
        FILE_KEY,
    )


def parse_all_attributes(lines: DataFrame) -> DataFrame:
    """Parse each line into ``kind``, ``raw_text`` (null for records) and a map of all its ``attributes``."""
    field = StructField("attributes", MapType(StringType(), StringType()))
    return _map_lines(lines, lambda batch: [batch.attributes()], [field])


def parse_generic_records(lines: DataFrame) -> DataFrame:
    """Parse records from files with an unknown schema, collecting all attributes into an ``attributes`` map."""
    return (
        parse_all_attributes(lines)
        .filter(col("kind") == RECORD)
        .drop("kind", "raw_text")
    )
