"""Files that are well-formed but not written one record per line: on one line, wrapped, nested or commented out.

Such a file's records are its root's children, which only a parser that starts at the top can find. That is
sequential work, so it is kept for the files whose skipped lines show that they may need it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import or_
from xml.parsers.expat import ExpatError

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    is_valid_utf8,
    lit,
    when,
)

from threadmill.functions.layout import (
    CLOSING_DELIMITERS,
    DAMAGED,
    PROLOG_MARKUP,
    RecordLineStats,
    classify_layout,
)
from threadmill.functions.xml import ENVELOPE, RECORD, iter_root_children
from threadmill.operators.joins import lookup_join
from threadmill.operators.tasks import map_rows
from threadmill.operators.xml_lines import FILE_KEY
from threadmill.session import task_count
from threadmill.workspace import checkpoint

LAYOUT_FLAGS = ["is_utf8", "closes_markup", "has_prolog"]
# An unescaped ampersand is a syntax error except inside comments and similar markup, which can span multiple lines.
_BARE_AMPERSAND = r"&(?![^\s&;<]++;)"
_OPENS_MARKUP = r"<!|<\?(?!xml\s[^<>]*+>)"


def with_layout_flags(lines: DataFrame) -> DataFrame:
    """Add the per-line flags that ``detect_file_layouts`` needs after ``line_text`` is dropped."""

    def contains_any(substrings: Sequence[str]) -> Column:
        return reduce(or_, map(col("line_text").contains, substrings))

    flags = (
        is_valid_utf8("line_text"),
        contains_any(CLOSING_DELIMITERS),
        contains_any(PROLOG_MARKUP),
    )
    return lines.withColumns(dict(zip(LAYOUT_FLAGS, flags)))


def detect_file_layouts(parsed_lines: DataFrame) -> DataFrame:
    """Classify each file's ``layout`` as ``plain``, ``damaged`` or ``doubtful`` from parsed lines with layout flags.

    One aggregation identifies most damaged files, regardless of how many malformed lines they have. For the remaining
    files, only the skipped lines are shuffled and parsed.
    """
    is_record = col("kind") == RECORD
    line_id = col("line_id")
    first_error_id, first_markup_id = (
        F.min(when(col("raw_text").rlike(pattern), line_id))
        for pattern in (_BARE_AMPERSAND, _OPENS_MARKUP)
    )
    has_error = first_error_id.isNotNull() & (
        first_markup_id.isNull() | (first_error_id < first_markup_id)
    )
    record_aggs = (
        count_if(is_record),
        F.min(when(is_record, line_id)),
        F.max(when(is_record, line_id)),
        bool_or(is_record & col("closes_markup")),
        bool_or(is_record & col("has_prolog")),
    )
    file_stats = parsed_lines.groupBy(FILE_KEY).agg(
        has_error | ~bool_and("is_utf8"), *record_aggs
    )
    file_stats = checkpoint(
        file_stats.toDF(*FILE_KEY, "is_damaged", *RecordLineStats._fields)
    )

    def classify_files(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (site, file_name, *record_stats), file_rows in groupby(
            rows, key=lambda row: row[:-2]
        ):
            skipped = (row[-2:] for row in file_rows if row[-1] is not None)
            yield site, file_name, classify_layout(
                skipped, RecordLineStats(*record_stats)
            )

    unclassified = file_stats.filter(~col("is_damaged")).drop("is_damaged")
    skipped_lines = lookup_join(
        parsed_lines.filter(~is_record).select(*FILE_KEY, "line_id", "raw_text"),
        unclassified,
        FILE_KEY,
    )
    sorted_lines = _partition_and_sort_by_file(
        unclassified.unionByName(skipped_lines, allowMissingColumns=True)
    )
    classified = map_rows(
        sorted_lines, classify_files, "site string, file_name string, layout string"
    )
    return classified.union(
        file_stats.filter("is_damaged").select(*FILE_KEY, lit(DAMAGED))
    )


def _partition_and_sort_by_file(lines: DataFrame) -> DataFrame:
    return lines.repartition(
        task_count(lines.sparkSession), *FILE_KEY
    ).sortWithinPartitions(*FILE_KEY, "line_id")


def parse_documents(
    lines: DataFrame, extract: Callable[[dict[str, str]], Iterable], columns_ddl: str
) -> DataFrame:
    """Stream each file's lines through a single parser, in order and in constant memory.

    Each child of the root element yields a ``record`` row, numbered in ``line_id``, with the values that ``extract``
    returns for its attributes. ``columns_ddl`` is the schema of those values. Only well-formed files end with an
    ``envelope`` row; callers must discard the records of all other files.
    """

    def parse_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for file_key, file_rows in groupby(rows, key=lambda row: row[:2]):
            try:
                for record_no, record in enumerate(
                    iter_root_children(row[2] + b"\n" for row in file_rows), start=1
                ):
                    yield *file_key, record_no, RECORD, *extract(record)
            except ExpatError:
                continue
            yield *file_key, 0, ENVELOPE, *extract({})

    return map_rows(
        _partition_and_sort_by_file(lines).select(
            *FILE_KEY, col("line_text").cast("binary")
        ),
        parse_partition,
        f"site string, file_name string, line_id bigint, kind string, {columns_ddl}",
    )
