"""Typed views of the loaded tables, shared by the reports and models.

A dump may contain exact duplicates of a post. Unlike the feature table, these views deduplicate posts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from threadmill.functions.values import as_number, as_time, parse_tags
from threadmill.model import ANSWER, POST_KEY, QUESTION, QUESTION_KEY, USER_KEY, Dump
from threadmill.operators.features import (
    VOTE_TYPES,
    join_author_details,
    badge_counts,
    vote_and_comment_counts,
    vote_counts,
)
from threadmill.operators.joins import lookup_join


def with_typed_post_columns(posts: DataFrame) -> DataFrame:
    """Select post columns, including ``user_id``, ``question_id``, a ``created`` timestamp and numeric ``views``."""
    return posts.select(
        *POST_KEY,
        "post_type_id",
        col("parent_id").alias("question_id"),
        col("owner_user_id").alias("user_id"),
        as_time("creation_date").alias("created"),
        as_number("view_count").alias("views"),
        "tags",
        "title",
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Return typed posts deduplicated by post key. Only the columns used downstream are shuffled."""
    return with_typed_post_columns(posts).dropDuplicates(POST_KEY)


def filter_owned_posts(posts: DataFrame) -> DataFrame:
    """Return deduplicated posts of any type that have an owner."""
    return deduplicate_posts(posts.filter(col("owner_user_id").isNotNull()))


def questions(posts: DataFrame) -> DataFrame:
    return deduplicate_posts(posts.filter(col("post_type_id") == QUESTION)).drop(
        "post_type_id", "question_id"
    )


def answers(posts: DataFrame) -> DataFrame:
    return deduplicate_posts(posts.filter(col("post_type_id") == ANSWER)).drop(
        "post_type_id", "views", "tags", "title"
    )


def with_question(df: DataFrame, posts: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``asker_id``, ``asked`` timestamp and ``tags`` of the question referenced by ``question_id``."""
    question_details = questions(posts).select(
        col("post_id").alias("question_id"),
        "site",
        col("user_id").alias("asker_id"),
        col("created").alias("asked"),
        "tags",
    )
    return lookup_join(df, question_details, QUESTION_KEY, how)


def with_first_answer(questions_df: DataFrame, posts: DataFrame) -> DataFrame:
    """Add an ``answered`` flag and a ``first_answer`` timestamp to each question."""
    first_answers = (
        posts.filter(col("post_type_id") == ANSWER)
        .groupBy(col("parent_id").alias("post_id"), "site")
        .agg(
            lit(True).alias("answered"),
            F.min(as_time("creation_date")).alias("first_answer"),
        )
    )
    return questions_df.join(first_answers, POST_KEY, "left").fillna(
        {"answered": False}
    )


def with_vote_counts(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Add vote counts to deduplicated posts, defaulting to 0. Both sides are already partitioned by post key."""
    return posts.join(vote_counts(votes), POST_KEY, "left").fillna(0, list(VOTE_TYPES))


def with_vote_and_comment_counts(posts: DataFrame, dump: Dump) -> DataFrame:
    """Add vote counts and ``comment_count`` to deduplicated posts, defaulting to 0."""
    counts = vote_and_comment_counts(dump.votes, dump.comments)
    return posts.join(counts, POST_KEY, "left").fillna(
        0, [*VOTE_TYPES, "comment_count"]
    )


def explode_tags(df: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per distinct ``tag``."""
    return df.withColumn("tag", explode(parse_tags("tags"))).drop("tags")


def aggregate_user_accounts(users: DataFrame) -> DataFrame:
    """Return one row per user, with the highest ``reputation``, earliest ``joined`` and latest ``last_seen``."""
    return (
        users.filter(col("user_id").isNotNull())
        .groupBy(USER_KEY)
        .agg(
            F.max(as_number("reputation")).alias("reputation"),
            F.min(as_time("creation_date")).alias("joined"),
            F.max(as_time("last_access_date")).alias("last_seen"),
        )
    )


def with_author_stats(df: DataFrame, dump: Dump) -> DataFrame:
    """Add the author's account columns and ``badge_count``, which defaults to 0."""
    author_stats = aggregate_user_accounts(dump.users).join(
        badge_counts(dump.badges), USER_KEY, "full"
    )
    return join_author_details(df, author_stats).fillna(0, ["badge_count"])


def user_activity(dump: Dump) -> DataFrame:
    """Return ``site``, ``user_id`` and ``created`` for each post and comment that has an author and a timestamp."""
    post_events = with_typed_post_columns(dump.posts).select(*USER_KEY, "created")
    comment_events = dump.comments.select(*USER_KEY, as_time("creation_date"))
    return post_events.union(comment_events).dropna()
