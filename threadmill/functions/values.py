"""Column expressions that parse a dump's strings into typed values. Invalid input yields null instead of an error."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    call_function,
    col,
    lit,
    lower,
    regexp_extract_all,
    split,
    trunc,
    when,
)

# Timestamp (2021-03-04T05:06:07.890) and integer formats used in the dumps.
_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\d\z"
_INTEGER_PATTERN = r"^[0-9]{1,9}\z"


def as_time(column: str) -> Column:
    """Parse the column as a timestamp without time zone."""
    return when(
        col(column).rlike(_TIMESTAMP_PATTERN), col(column).try_cast("timestamp_ntz")
    )


def as_date(column: str) -> Column:
    """Parse the column as a timestamp and return its date."""
    return as_time(column).cast("date")


def as_number(column: str) -> Column:
    """Parse the column as a non-negative integer of at most nine digits."""
    return when(col(column).rlike(_INTEGER_PATTERN), col(column).try_cast("bigint"))


def parse_tags(column: str) -> Column:
    """Parse ``<a><b>`` or ``|a|b|`` into an array of distinct tags, preserving case and whitespace."""
    return array_distinct(array_remove(split(column, "[<>|]"), ""))


def extract_words(column: str) -> Column:
    """Tokenize text into distinct lowercase words, keeping terms such as ``c++``, ``c#`` and ``node.js`` intact."""
    word_pattern = r"[\p{L}\p{M}\p{N}]++(?:[.&'_-][\p{L}\p{M}\p{N}]++)*+[+#]*+"
    return array_distinct(regexp_extract_all(lower(column), lit(word_pattern), 0))


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month, as a date."""
    return trunc(timestamp.cast("date"), "month")


def millis_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col - start_col`` in milliseconds, independent of the session time zone."""
    return call_function(
        "div", col(end_col) - col(start_col), lit(timedelta(milliseconds=1))
    )
