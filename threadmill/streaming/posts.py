"""Streaming jobs over a stream of posts with at-least-once delivery."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    explode,
    sequence,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions.values import millis_between
from threadmill.model import ANSWER, POST_KEY, QUESTION, QUESTION_KEY
from threadmill.operators import views
from threadmill.operators.joins import lookup_join
from threadmill.sources.versioned import AppendTable, KeyedTable, site_partition_id
from threadmill.streaming.job import StreamJob, deduplicate_stream, build_upsert_writer


class TrendingTagsJob(StreamJob):
    """Tracks tags with at least ``min_questions`` questions in ``weeks``-week sliding windows starting each Monday."""

    def __init__(
        self, spark: SparkSession, root: str, weeks: int = 4, min_questions: int = 2
    ) -> None:
        super().__init__(spark, root)
        self.weeks = weeks
        self.min_questions = min_questions
        self.windows = KeyedTable(
            spark,
            f"{root}/windows",
            "site string, window_start date, tag string, question_count bigint",
            ["tag", "site", "window_start"],
            site_partition_id(),
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        week_start = trunc(col("created").cast("date"), "week").alias("monday")
        questions_df = (
            views.with_typed_post_columns(stream_df)
            .filter(col("post_type_id") == QUESTION)
            .select(*POST_KEY, week_start, "tags")
        )
        window_starts = array(
            *(date_sub("monday", 7 * week_offset) for week_offset in range(self.weeks))
        )
        tag_counts_df = (
            views.explode_tags(deduplicate_stream(questions_df.dropna(), POST_KEY))
            .withColumn("window_start", explode(window_starts))
            .groupBy(self.windows.key)
            .agg(count("*").alias("question_count"))
        )
        return {
            "windows": build_upsert_writer(
                tag_counts_df.filter(col("question_count") >= self.min_questions),
                self.windows,
            )
        }

    def result(self) -> DataFrame:
        return self.windows.read()


class QuickAnswersJob(StreamJob):
    """Joins questions to the answers posted ``within`` a given interval, regardless of arrival order.

    A stream-stream join would hold all answers to a question under one state key, in a single task. Instead, posts are
    written to a table and each micro-batch appends the newly matched pairs using batch joins, which can split a skewed
    join key. Posts are partitioned by site and ``period`` (``year``, ``month`` or ``week``). A micro-batch reads only
    the partitions within the join interval of its own posts, so a late post does not trigger a full table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        within: timedelta = timedelta(hours=24),
        period: str = "year",
    ) -> None:
        super().__init__(spark, root)
        self.within = within
        self.posts = AppendTable(
            spark,
            f"{root}/posts",
            "site string, post_id string, post_type_id string, question_id string, created timestamp_ntz",
            site_partition_id(trunc(col("created").cast("date"), period)),
            snapshot_every=20,
        )
        self.pairs = AppendTable(
            spark,
            f"{root}/pairs",
            "site string, answer_id string, question_id string, delay_ms bigint",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        posts_df = (
            views.with_typed_post_columns(stream_df)
            .filter(
                col("post_type_id").isin(QUESTION, ANSWER) & col("created").isNotNull()
            )
            .select(*POST_KEY, "post_type_id", "question_id", "created")
        )
        return {
            "posts": build_upsert_writer(
                deduplicate_stream(posts_df, POST_KEY), self.posts, self._add_pairs
            )
        }

    def _pairs(
        self, answer_source_df: DataFrame, question_source_df: DataFrame
    ) -> DataFrame:
        answers_df = answer_source_df.filter(col("post_type_id") == ANSWER)
        questions_df = question_source_df.filter(
            col("post_type_id") == QUESTION
        ).select(
            col("post_id").alias("question_id"), "site", col("created").alias("asked")
        )
        pairs_df = lookup_join(answers_df, questions_df, QUESTION_KEY).withColumns(
            {
                "answer_id": col("post_id"),
                "delay_ms": millis_between("asked", "created"),
            }
        )
        return pairs_df.filter(
            col("delay_ms").between(0, self.within // timedelta(milliseconds=1))
        )

    def _add_pairs(self, version: int) -> None:
        new_df = self.posts.read_version(version)
        max_delay_days = math.ceil(self.within / timedelta(days=1))
        batch_dates_df = new_df.select(
            "site", col("created").cast("date").alias("day")
        ).distinct()
        candidate_dates_df = batch_dates_df.withColumn(
            "created",
            explode(
                sequence(
                    date_sub("day", max_delay_days), date_add("day", max_delay_days)
                )
            ),
        )
        existing_df = self.posts.read(
            before=version, parts=self.posts.parts_of(candidate_dates_df)
        )
        self.pairs.commit(
            self._pairs(new_df, existing_df.union(new_df)).union(
                self._pairs(existing_df, new_df)
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self.pairs.read()
