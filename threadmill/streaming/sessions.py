"""Incremental sessionization of a stream of comments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, call_function, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions.values import as_time
from threadmill.model import USER_KEY
from threadmill.sources.versioned import KeyedTable, bucket, site_partition_id
from threadmill.streaming.job import StreamJob
from threadmill.workspace import staged


class CommentSessions(StreamJob):
    """Groups each user's comments into sessions, ending a session after more than ``gap`` of inactivity.

    Spark's session windows need a watermark to be finalized, which would drop late comments. This job uses the sessions
    table as its state instead, so an arbitrarily late comment can extend a session or merge two. Comments are first
    pre-aggregated into fixed time slots of length ``gap``, so a user's window partition has at most two rows per slot,
    regardless of comment volume. The table is partitioned by site and into ``buckets`` user buckets, and a micro-batch
    reads only the partitions that contain its users.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(minutes=30),
        buckets: int = 4,
    ) -> None:
        super().__init__(spark, root)
        self.gap = gap
        self.sessions = KeyedTable(
            spark,
            f"{root}/sessions",
            "site string, user_id string, first_at timestamp_ntz, last_at timestamp_ntz, comment_count bigint",
            [*USER_KEY, "first_at"],
            site_partition_id(bucket("user_id", buckets)),
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        comments_df = stream_df.select(
            *USER_KEY, as_time("creation_date").alias("time")
        ).dropna()
        return {"sessions": comments_df.writeStream.foreachBatch(self._merge)}

    def _slots(self, comments_df: DataFrame) -> DataFrame:
        time_since_origin = col("time") - lit("0000-01-01").cast("timestamp_ntz")
        slot_index = call_function("div", time_since_origin, lit(self.gap)).alias(
            "slot"
        )
        aggregates = (
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
            count("*").alias("comment_count"),
        )
        return comments_df.groupBy(*USER_KEY, slot_index).agg(*aggregates).drop("slot")

    def _merge(self, comments_df: DataFrame, version: int) -> None:
        user_window = Window.partitionBy(USER_KEY).orderBy("first_at", "is_new")
        previous_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = previous_end.isNull() | (
            col("first_at") > previous_end + lit(self.gap)
        )
        with staged(self._slots(comments_df), self.spark) as new_slots_df:
            existing_df = self.sessions.read(
                before=version, parts=self.sessions.parts_of(new_slots_df)
            )
            existing_df = existing_df.join(
                new_slots_df.select(USER_KEY).distinct(), USER_KEY
            )
            intervals_df = (
                new_slots_df.withColumn("is_new", lit(True))
                .unionByName(existing_df.withColumn("is_new", lit(False)))
                .withColumn("opening", when(is_session_start, col("first_at")))
                .withColumn("session_start", F.max("opening").over(user_window))
            )
            upserts_df = (
                intervals_df.groupBy(*USER_KEY, col("session_start").alias("first_at"))
                .agg(
                    F.max("last_at").alias("last_at"),
                    F.sum("comment_count").alias("comment_count"),
                    bool_or("is_new").alias("is_new"),
                )
                .filter("is_new")
            )
            superseded_df = intervals_df.filter(
                ~col("is_new") & (col("first_at") != col("session_start"))
            )
            self.sessions.commit(upserts_df, version, deleted=superseded_df)

    def result(self) -> DataFrame:
        return self.sessions.read()
