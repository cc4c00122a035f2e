"""Build the post feature table: each post with its author attributes and vote, comment and badge counts.

Null and zero have different meanings. A post with no votes has null counts, while a post with only other vote types
has zeros. Input rows are not deduplicated, so a user with two records produces two rows for each of their posts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from threadmill.model import ACCEPTANCE_VOTE, DOWNVOTE, POST_KEY, UPVOTE, USER_KEY, Dump
from threadmill.operators.joins import (
    lookup_join,
    pad_missing_keys,
    padded_join,
    union_by_name,
)

VOTE_TYPES = {"acceptance": ACCEPTANCE_VOTE, "upvotes": UPVOTE, "downvotes": DOWNVOTE}

# Maps each output column to its source column.
FEATURE_SOURCES = {
    "PostId": "post_id",
    "PostTypeId": "post_type_id",
    "CreationDate": "creation_date",
    "UserId": "user_id",
    "Tags": "tags",
    "Comments": "comment_count",
    "ParentId": "parent_id",
    "Acceptance": "acceptance",
    "Upvotes": "upvotes",
    "Downvotes": "downvotes",
    "UserDate": "user_date",
    "LastAccess": "last_access",
    "Reputation": "reputation",
    "Badges": "badge_count",
    "ViewCount": "view_count",
    "SourceId": "site",
}


def vote_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``acceptance``, ``upvotes`` and ``downvotes``."""
    return [
        count_if(col("vote_type_id") == vote_type).alias(name)
        for name, vote_type in VOTE_TYPES.items()
    ]


def vote_counts(votes: DataFrame) -> DataFrame:
    """Count acceptance votes, upvotes and downvotes per post ID, whether or not the post exists."""
    counts = (
        votes.filter(col("post_id").isNotNull())
        .groupBy(POST_KEY)
        .agg(*vote_count_aggregates())
    )
    return counts.select("site", "post_id", *VOTE_TYPES)


def comment_counts(comments: DataFrame) -> DataFrame:
    """Count comments per post ID, whether or not the post exists."""
    counts = (
        comments.filter(col("post_id").isNotNull())
        .groupBy(POST_KEY)
        .agg(count("*").alias("comment_count"))
    )
    return counts.select("site", "post_id", "comment_count")


def badge_counts(badges: DataFrame) -> DataFrame:
    """Count badges per user. Badges with a null ID are excluded, so the count can be 0."""
    counts = (
        badges.filter(col("user_id").isNotNull())
        .groupBy(USER_KEY)
        .agg(count("badge_id").alias("badge_count"))
    )
    return counts.select("site", "user_id", "badge_count")


def union_votes_and_comments(votes: DataFrame, comments: DataFrame) -> DataFrame:
    """Union votes and comments as per-row count increments, with nulls in the other source's columns."""
    flags = [
        col("vote_type_id").eqNullSafe(vote_type).cast("int").alias(name)
        for name, vote_type in VOTE_TYPES.items()
    ]
    return union_by_name(
        votes.select(*POST_KEY, *flags),
        comments.select(*POST_KEY, lit(1).alias("comment_count")),
    )


def vote_and_comment_counts(votes: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the columns of ``vote_counts`` and ``comment_counts`` in a single shuffle."""
    sums = [F.sum(name).alias(name) for name in (*VOTE_TYPES, "comment_count")]
    return (
        union_votes_and_comments(votes, comments)
        .filter(col("post_id").isNotNull())
        .groupBy(POST_KEY)
        .agg(*sums)
    )


def select_post_columns(posts: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the feature columns that come from the posts table."""
    owner_id = col("owner_user_id").alias("user_id")
    return posts.select(
        "site",
        "post_id",
        "post_type_id",
        "parent_id",
        "creation_date",
        "view_count",
        owner_id,
        "tags",
        *extra_cols
    )


def authors(users: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the feature columns that come from the users table."""
    date_cols = col("creation_date").alias("user_date"), col("last_access_date").alias(
        "last_access"
    )
    return users.select("site", "user_id", "reputation", *date_cols, *extra_cols)


def join_post_details(posts: DataFrame, details: DataFrame) -> DataFrame:
    """Left join details that have one row per post, keeping unmatched posts."""
    return lookup_join(posts, details, POST_KEY, "left")


def join_author_details(df: DataFrame, details: DataFrame) -> DataFrame:
    """Left join details that have one row per user, keeping rows with a null or unmatched user ID."""
    return lookup_join(df, details, USER_KEY, "left")


def join_user_records(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Left join posts to their owners' user records, allowing many-to-many matches and skew on either side."""
    return padded_join(posts, pad_missing_keys(users, posts, USER_KEY), USER_KEY)


def select_feature_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the feature columns present in ``df``, using their output names and order."""
    available_cols = set(df.columns)
    columns = [
        col(source).alias(name)
        for name, source in FEATURE_SOURCES.items()
        if source in available_cols
    ]
    return df.select(*columns, *extra_cols)


def join_features(posts: DataFrame, users: DataFrame, dump: Dump) -> DataFrame:
    """Join projected posts and authors with the vote, comment and badge counts from ``dump``.

    Post-level and user-level features are combined separately first, so the wide post rows are shuffled twice
    rather than four times. Badges are counted even if the user has no record.
    """
    user_features = join_author_details(
        pad_missing_keys(users, posts, USER_KEY), badge_counts(dump.badges)
    )
    return padded_join(
        join_post_details(posts, vote_and_comment_counts(dump.votes, dump.comments)),
        user_features,
        USER_KEY,
    )


def post_features(dump: Dump) -> DataFrame:
    """Build the 16-column feature table for all sites in the dump."""
    return select_feature_columns(
        join_features(select_post_columns(dump.posts), authors(dump.users), dump)
    )
