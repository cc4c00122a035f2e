"""Apply keep/drop decisions computed on narrow tables to the full rows of a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, named_struct, xxhash64

from threadmill.llm.columns import (
    with_positional_names,
    positional_column,
    sanitize_text,
)
from threadmill.operators.joins import lookup_join
from threadmill.workspace import materialize


def document_key(doc_id: Column | str, text: Column | str) -> Column:
    """Build a composite key that tolerates null and duplicate ids. Keys are equal only if both id and text match."""
    return named_struct(lit("doc_id"), doc_id, lit("text_hash"), xxhash64(text))


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return ``with_positional_names(documents)`` with a ``key`` column added."""
    key = document_key(
        positional_column(documents, "doc_id"),
        sanitize_text(positional_column(documents, "text")),
    )
    return with_positional_names(documents).withColumn("key", key)


def select_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the kept documents with all columns, deduplicated. ``decisions`` has ``kept`` and ``rows`` per ``key``.

    Only dropped or duplicated keys are joined. When there are few, Spark broadcasts them and no text is shuffled.
    """
    is_dropped_or_duplicate = ~col("kept") | (col("rows") > 1)
    excluded_keys = materialize(
        decisions.filter(is_dropped_or_duplicate).select("key", "kept"),
        "dedup-exceptions",
    )
    rows = with_document_key(documents)
    duplicate_keys = excluded_keys.filter("kept")
    kept_rows = lookup_join(rows, excluded_keys, ["key"], "left_anti")
    if not duplicate_keys.isEmpty():
        kept_rows = kept_rows.union(
            lookup_join(rows, duplicate_keys, ["key"], "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return kept_rows.drop("key").toDF(*documents.columns)
