"""Jobs that diff and merge a newer XML dump against the loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from threadmill.model import POST_KEY, POSTS, VOTES, Dump
from threadmill.operators.delivery import (
    Delivery,
    find_complete_sites,
    parse_table_records,
)
from threadmill.operators.features import VOTE_TYPES, vote_counts, vote_count_aggregates
from threadmill.operators.joins import (
    lookup_join,
    filter_dump_by_sites,
    make_site_filter,
)
from threadmill.sources.versioned import AppendTable, KeyedTable
from threadmill.workspace import run_concurrently

POST_VALUES = [column for column in POSTS.column_names if column not in POST_KEY]
VOTE_KEY = ["vote_id", "site"]


def overlay_delivered_sites(loaded_dump: Dump, delivery: Delivery) -> Dump:
    """Return ``loaded_dump`` with the delivery's complete sites replacing the existing data for those sites."""
    complete_sites = find_complete_sites(delivery.files)
    retained_sites = (
        loaded_dump.posts.select("site").distinct().exceptAll(complete_sites)
    )
    return filter_dump_by_sites(loaded_dump, retained_sites).union(
        filter_dump_by_sites(delivery.dump, complete_sites)
    )


def _join_post_versions(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer join each post's ``old`` values with its last ``new`` record, for sites with a posts file."""
    delivered_sites = (
        lines.filter(col("file_name") == POSTS.file_name).select("site").distinct()
    )
    existing = (
        make_site_filter(delivered_sites)(posts)
        .dropDuplicates(POST_KEY)
        .select(*POST_KEY, struct(*POST_VALUES).alias("old"))
    )
    incoming = (
        parse_table_records(lines, POSTS)
        .filter(col("post_id").isNotNull())
        .groupBy(POST_KEY)
        .agg(max_by(struct(*POST_VALUES), "line_id").alias("new"))
    )
    return existing.join(incoming, POST_KEY, "full")


def diff_posts(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the posts that the XML lines add, remove or change, with the names of the changed columns.

    Only sites with a posts file are compared. A post whose line is malformed is reported as removed.
    """
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_columns = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in POST_VALUES)
    )
    changed_columns = when(change_type == "changed", diff_columns).alias(
        "changed_columns"
    )
    changes = _join_post_versions(posts, lines).filter(~old.eqNullSafe(new))
    return changes.select(
        "site", "post_id", change_type.alias("change_type"), changed_columns
    )


class PostStore:
    """A persistent posts table into which newer dumps are upserted.

    ``status`` records the result of the site's latest merge for each post: ``inserted``, ``matched`` (overwritten) or
    ``vanished`` (missing from the dump, values retained). Posts from sites that have never been merged are ``kept``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, f"{POSTS.schema}, status string", POST_KEY)

    def initialize(self, posts: DataFrame) -> None:
        """Deduplicate and store the initial posts. No-op if the table already exists."""
        self.table.commit(
            posts.dropDuplicates(POST_KEY).withColumn("status", lit("kept")), 0
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the posts parsed from XML lines as one new version containing only the delivered sites."""
        old, new = col("old"), col("new")
        status = (
            when(old.isNull(), "inserted")
            .when(new.isNull(), "vanished")
            .otherwise("matched")
        )
        merged = _join_post_versions(self.table.read(), lines).select(
            *POST_KEY, coalesce(new, old).alias("post"), status.alias("status")
        )
        self.table.commit(
            merged.select(*POST_KEY, "post.*", "status"), self.table.next_version()
        )


class VoteCountStore:
    """Persistent vote counts per post, updated incrementally from newer dumps.

    Each version commits its new votes first, then the counts of the affected posts. Storing the votes makes
    reprocessing a delivery idempotent and allows recovery from a failure between the two writes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.votes = AppendTable(
            spark,
            f"{path}/votes",
            "site string, vote_id string, post_id string, vote_type_id string",
        )
        self.counts = KeyedTable(
            spark,
            f"{path}/counts",
            "site string, post_id string, acceptance bigint, upvotes bigint, downvotes bigint, new_votes bigint",
            POST_KEY,
        )

    def initialize(self, votes: DataFrame) -> None:
        """Store the initial votes and their counts. No-op if they are already stored."""
        counts = vote_counts(votes).withColumn("new_votes", lit(0))
        run_concurrently(
            votes.sparkSession,
            lambda: self.votes.commit(votes, 0),
            lambda: self.counts.commit(counts, 0),
        )

    def apply(self, lines: DataFrame) -> None:
        """Append the votes from XML lines whose IDs are not already stored, and update the counts."""
        incoming_votes = parse_table_records(lines, VOTES).filter(
            col("vote_id").isNotNull()
        )
        sites = (
            lines.filter(col("file_name") == VOTES.file_name).select("site").distinct()
        )
        existing_keys = (
            make_site_filter(sites)(self.votes.read()).select(VOTE_KEY).distinct()
        )
        self.votes.commit(
            lookup_join(incoming_votes, existing_keys, VOTE_KEY, "left_anti"),
            self.votes.next_version(),
        )
        for version in range(self.counts.next_version(), self.votes.next_version()):
            self._count(version)

    def _count(self, version: int) -> None:
        votes = self.votes.read_version(version).filter(col("post_id").isNotNull())
        deltas = (
            votes.groupBy(POST_KEY)
            .agg(*vote_count_aggregates(), count("*").alias("new_votes"))
            .alias("added")
        )
        totals = [
            (col(f"added.{name}") + zeroifnull(f"stored.{name}")).alias(name)
            for name in (*VOTE_TYPES, "new_votes")
        ]
        updated_counts = deltas.join(
            self.counts.read().alias("stored"), POST_KEY, "left"
        ).select(*POST_KEY, *totals)
        self.counts.commit(updated_counts, version)
