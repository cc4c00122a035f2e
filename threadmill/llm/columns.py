"""Column expressions and projections shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename all columns by position, so that they cannot collide with an operator's own columns."""
    return df.toDF(*(f"_input_{position}" for position in range(len(df.columns))))


def positional_column(df: DataFrame, name: str) -> Column:
    """Return the column of ``with_positional_names(df)`` that corresponds to the first exact match for ``name``."""
    if name not in df.columns:
        raise ValueError(f"A column {name} is needed, but there are only {df.columns}.")
    return col(f"_input_{df.columns.index(name)}")


def select_exact(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by exact name, even if other columns have the same name or differ only in case."""
    return with_positional_names(df).select(
        *(positional_column(df, name).alias(name) for name in names)
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that any string function accepts the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitised, non-null ``text``."""
    return select_exact(documents, "doc_id", "text").withColumn(
        "text", sanitize_text("text")
    )


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("bigint")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A-Z. ASCII text uses ``lower``, which is equivalent there and much faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per element inside an array function."""
    return transform(array(value), lambda x: body(x))[0]


def unpack(struct_col: Column) -> Column:
    """Expand an expensive struct into columns, blocking the predicate pushdown that would recompute it."""
    return inline(array(struct_col))


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)
