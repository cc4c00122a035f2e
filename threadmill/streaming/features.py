"""Incremental updates to the post feature table from streams of votes, comments and badges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from threadmill.model import FEATURE_TYPES, POST_KEY, USER_KEY
from threadmill.operators import features
from threadmill.sources.versioned import (
    AppendTable,
    KeyedTable,
    bucket,
    site_partition_id,
)
from threadmill.streaming.job import StreamJob
from threadmill.workspace import staged

_POST_COUNT_COLUMNS = [*features.VOTE_TYPES, "comment_count"]
_COUNT_COLUMNS = [*_POST_COUNT_COLUMNS, "badge_count"]


def union_activity_streams(
    votes: DataFrame, comments: DataFrame, badges: DataFrame
) -> DataFrame:
    """Union the three streams so that a single query and checkpoint determine the contents of each micro-batch."""
    badge_events = badges.select(
        *USER_KEY, col("badge_id").isNotNull().cast("int").alias("badge_count")
    )
    events = features.union_votes_and_comments(votes, comments).unionByName(
        badge_events, allowMissingColumns=True
    )
    return events.dropna(how="all", subset=["post_id", "user_id"])


class PostFeaturesJob(StreamJob):
    """Updates the features of a fixed set of posts and users from the output of ``union_activity_streams``.

    Running counts are held in the query's state. Each micro-batch upserts only the posts whose counts, or whose
    owner's badge count, changed. Each site's posts are hashed into ``num_buckets`` buckets, and a micro-batch reads only
    the buckets with affected posts. The ``owners`` table maps each user to the buckets that contain their posts.
    """

    def __init__(self, spark: SparkSession, root: str, num_buckets: int = 4) -> None:
        super().__init__(spark, root)
        columns = ", ".join(
            f"{features.FEATURE_SOURCES[name]} {data_type}"
            for name, data_type in FEATURE_TYPES.items()
        )
        # Posts and users may both contain duplicates, so there is no natural key and row_id is a surrogate key.
        self.rows = KeyedTable(
            spark,
            f"{root}/features",
            f"row_id bigint, {columns}",
            ["row_id"],
            site_partition_id(bucket("post_id", num_buckets)),
        )
        self.owners = AppendTable(
            spark,
            f"{root}/owners",
            "site string, user_id string, rows_part bigint",
            site_partition_id(),
        )

    def initialize(self, posts: DataFrame, users: DataFrame) -> None:
        """Store the posts joined to their authors, with null counts. Does nothing if already initialized."""
        base_df = features.join_user_records(
            features.select_post_columns(posts), features.authors(users)
        )
        null_counts = {name: lit(None) for name in _COUNT_COLUMNS}
        self.rows.commit(
            base_df.withColumns(
                {"row_id": monotonically_increasing_id(), **null_counts}
            ),
            0,
        )
        self.owners.commit(
            self.rows.read()
            .select(*USER_KEY, self.rows.part.alias("rows_part"))
            .distinct(),
            0,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        if not self.owners.versions():
            raise RuntimeError(
                "Call initialize() with the posts and users before starting the job."
            )
        totals = stream_df.groupBy("post_id", *USER_KEY).agg(
            *(F.sum(name).alias(f"new_{name}") for name in _COUNT_COLUMNS)
        )
        return {
            "counts": totals.writeStream.outputMode("update").foreachBatch(self._apply)
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, self.spark) as totals:
            by_post = totals.filter(col("post_id").isNotNull()).select(
                *POST_KEY, *(f"new_{n}" for n in _POST_COUNT_COLUMNS)
            )
            by_user = totals.filter(col("user_id").isNotNull()).select(
                *USER_KEY, "new_badge_count"
            )
            owner_parts = self.owners.read(parts=self.owners.parts_of(by_user)).join(
                by_user, USER_KEY, "left_semi"
            )
            affected_parts = (
                owner_parts.select("rows_part")
                .union(by_post.select(self.rows.part))
                .distinct()
            )
            existing_df = self.rows.read(
                parts={part for (part,) in affected_parts.collect()}
            )
            affected_df = features.join_author_details(
                features.join_post_details(existing_df, by_post), by_user
            ).dropna(how="all", subset=[f"new_{name}" for name in _COUNT_COLUMNS])
            updated_df = affected_df.withColumns(
                {name: coalesce(f"new_{name}", name) for name in _COUNT_COLUMNS}
            )
            self.rows.commit(updated_df, batch_id + 1)

    def result(self) -> DataFrame:
        return features.select_feature_columns(self.rows.read())
