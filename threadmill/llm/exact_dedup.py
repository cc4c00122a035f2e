"""Skew-resistant exact deduplication, for corpora where a single text may account for many of the rows.

Duplicates are aggregated in three stages: within each task, then by digest and salt, and finally by digest. The salt is
derived from the partition id, so a text that appears in a million tasks yields about a thousand rows per group in each
later stage. The full content is part of the grouping key at every stage, so the digest is only used for partitioning
and a hash collision can never merge different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    sha2,
    spark_partition_id,
    when,
)

from threadmill.llm.columns import select_document_texts, lower_ascii
from threadmill.llm.selection import document_key, select_kept_documents
from threadmill.operators.joins import lookup_join
from threadmill.workspace import materialize

DigestFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def _aggregate_by_content(df: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content. ``content`` is set to null unless its digest has a collision."""
    # Spark's partial aggregation before this shuffle provides the per-task stage.
    salted_groups = (
        df.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("content", when(has_collision, col("content")))


def _assign_duplicate_groups(
    documents: DataFrame, salts: int, digest: DigestFunction
) -> DataFrame:
    normalized = select_document_texts(documents).select(
        "doc_id",
        document_key("doc_id", "text").alias("key"),
        lower_ascii("text").alias("content"),
    )
    # Wrap the digest in a generator so it is not recomputed for the null filter that Spark inserts before a join.
    hashed = normalized.withColumn("digest", explode(array(digest(col("content")))))
    groups = materialize(_aggregate_by_content(hashed, salts), "equal-texts")

    colliding_groups = groups.filter(col("content").isNotNull())
    members = lookup_join(
        hashed.drop("content"), groups.filter(col("content").isNull()), ["digest"]
    )
    if not colliding_groups.isEmpty():
        members = members.unionByName(
            lookup_join(hashed, colliding_groups, ["digest", "content"])
        )
    return members.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def find_duplicate_groups(
    documents: DataFrame, salts: int = 1024, digest: DigestFunction = sha256
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of its normalized text.

    Texts of any length are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Each
    group keeps its largest id, and keeps a null id only if it has no other. Rows tied on that id, such as repeated
    rows, are all marked as kept and all count towards ``group_size``. Rows that share an id are each grouped by their
    own text. The grouping does not depend on ``salts`` or ``digest``.
    """
    return _assign_duplicate_groups(documents, salts, digest).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_duplicates(
    documents: DataFrame, salts: int = 1024, digest: DigestFunction = sha256
) -> DataFrame:
    """Return exactly one row per group from ``find_duplicate_groups``, preserving all columns and the original text."""
    members = _assign_duplicate_groups(documents, salts, digest)
    # Rows with the same id may still differ in case, so break the tie by document key.
    tie_window = Window.partitionBy("doc_id", "digest", "content")
    key_counts = members.groupBy("key", "doc_id", "digest", "content", "kept").agg(
        count("*").alias("rows")
    )
    is_selected = col("kept") & (col("key") == F.max("key").over(tie_window))
    return select_kept_documents(documents, key_counts.withColumn("kept", is_selected))
