"""Data quality checks on the loaded tables: rows dropped or duplicated by the feature joins, and invalid values."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    size,
    when,
    zeroifnull,
)

from threadmill.functions.values import as_number, as_time
from threadmill.model import (
    ANSWER,
    BADGES,
    COMMENTS,
    DUMP_TABLES,
    POST_KEY,
    POSTS,
    USER_KEY,
    USERS,
    VOTES,
    Dump,
    DumpTable,
)
from threadmill.operators.features import (
    VOTE_TYPES,
    join_author_details,
    select_post_columns,
    union_votes_and_comments,
)
from threadmill.operators.joins import lookup_join
from threadmill.operators.views import questions
from threadmill.sources.filesystem import escape_glob

# Each table's foreign key columns, mapped to the tables they reference.
FOREIGN_KEYS = (
    (POSTS, {"parent_id": POSTS, "owner_user_id": USERS}),
    (VOTES, {"post_id": POSTS}),
    (COMMENTS, {"post_id": POSTS, "user_id": USERS}),
    (BADGES, {"user_id": USERS}),
)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def find_orphan_references(dump: Dump) -> DataFrame:
    """Count null references, orphan rows and distinct orphan ids per site and foreign key.

    Rows are pre-aggregated by id before the join, so a heavily referenced post is looked up only once.
    """
    references = _union_all(
        dump.read(table).select(
            "site", lit(f"{table.stored_name}.{column}"), lit(target.name), column
        )
        for table, columns in FOREIGN_KEYS
        for column, target in columns.items()
    ).toDF("site", "reference_name", "target", "id")
    target_ids = _union_all(
        dump.read(table).select(table.id_column, "site", lit(table.name))
        for table in (POSTS, USERS)
    ).toDF("id", "site", "target")

    is_orphan = col("id").isNotNull() & col("found").isNull()
    return (
        references.groupBy(references.columns)
        .count()
        .join(
            target_ids.distinct().withColumn("found", lit(True)),
            target_ids.columns,
            "left",
        )
        .groupBy("site", "reference_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("id").isNull(), col("count")).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(when(is_orphan, col("count")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def reconcile_features(dump: Dump) -> DataFrame:
    """Reconcile the feature table's totals with the source tables, per site and measure.

    ``exported_total`` equals ``source_total`` minus ``lost`` (null or orphan post ids) plus ``repeated`` (join
    fan-out from duplicate post or author rows).
    """
    rows_per_post = join_author_details(
        select_post_columns(dump.posts), dump.users.groupBy(USER_KEY).count()
    )
    rows_per_post = rows_per_post.groupBy(POST_KEY).agg(
        F.sum(coalesce("count", lit(1))).alias("rows")
    )
    amount = col("amount")
    row_count = zeroifnull("rows")
    measures = [*VOTE_TYPES, "comment_count"]
    return (
        union_votes_and_comments(dump.votes, dump.comments)
        .groupBy(POST_KEY)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .join(rows_per_post, POST_KEY, "left")
        .unpivot(["site", "rows"], measures, "measure", "amount")
        .filter(amount > 0)
        .groupBy("site", "measure")
        .agg(
            F.sum(amount).alias("source_total"),
            F.sum(when(row_count == 0, amount).otherwise(0)).alias("lost"),
            F.sum(amount * greatest(row_count - 1, lit(0))).alias("repeated"),
            F.sum(amount * row_count).alias("exported_total"),
        )
    )


def find_duplicate_keys(dump: Dump) -> DataFrame:
    """Return the duplicate primary keys in each table, with their total and distinct row counts."""

    def find_duplicates(table: DumpTable) -> DataFrame:
        versions = (
            dump.read(table)
            .filter(col(table.id_column).isNotNull())
            .groupBy(table.column_names)
            .count()
        )
        return (
            versions.groupBy(
                lit(table.stored_name).alias("table_name"),
                "site",
                col(table.id_column).alias("record_id"),
            )
            .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
            .filter(col("row_count") > 1)
        )

    return _union_all(map(find_duplicates, DUMP_TABLES))


def profile_attributes(dump: Dump) -> DataFrame:
    """Compute row, null, empty and distinct counts and the maximum length per table, site and column."""

    def unpivot_table(table: DumpTable) -> DataFrame:
        values = dump.read(table).unpivot(
            "site", list(table.columns.values()), "column_name", "value"
        )
        return values.withColumn("table_name", lit(table.stored_name))

    column_key = ["table_name", "site", "column_name"]
    value, row_count = col("value"), col("count")
    return (
        _union_all(map(unpivot_table, DUMP_TABLES))
        .groupBy("value", *column_key)
        .count()
        .groupBy(column_key)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", row_count).otherwise(0)).alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).cast("bigint").alias("max_length"),
        )
    )


def flag_rule_violations(posts: DataFrame) -> DataFrame:
    """Deduplicate posts and add a ``broken_rules`` array for invalid types, timestamps, view counts and parents."""
    is_answer = col("post_type_id") == ANSWER
    created_at = as_time("creation_date")
    rules = {
        "bad_type": col("post_type_id").isNull()
        | ~col("post_type_id").rlike(r"^[1-9][0-9]*\z"),
        "bad_time": created_at.isNull(),
        "bad_views": col("view_count").isNotNull() & as_number("view_count").isNull(),
        "no_question": is_answer & col("found").isNull(),
        "before_question": is_answer & (created_at < col("asked")),
    }
    parents = questions(posts).select(
        col("post_id").alias("parent_id"),
        "site",
        col("created").alias("asked"),
        lit(True).alias("found"),
    )
    violations = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    with_parents = lookup_join(
        posts.dropDuplicates(POST_KEY), parents, ["parent_id", "site"], "left"
    )
    return with_parents.select(*POSTS.column_names, violations.alias("broken_rules"))


def validate_posts(posts: DataFrame, output_path: str) -> DataFrame:
    """Write posts to new ``verdict=clean`` and ``verdict=quarantine`` partitions and return the rule violations.

    A single write populates both partitions, so every post ends up in exactly one.
    """
    verdict = when(size("broken_rules") == 0, "clean").otherwise("quarantine")
    flagged = flag_rule_violations(posts).withColumn("verdict", verdict)
    flagged.write.partitionBy("verdict").parquet(output_path)
    stored = posts.sparkSession.read.schema(flagged.schema).parquet(
        escape_glob(output_path)
    )
    quarantined = stored.filter(col("verdict") == "quarantine")
    return quarantined.select(
        "site", "post_id", explode("broken_rules").alias("rule_name")
    )
