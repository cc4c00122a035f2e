"""Streaming jobs that aggregate votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions.values import as_date
from threadmill.model import POST_KEY, VOTES
from threadmill.operators.features import vote_counts, vote_count_aggregates
from threadmill.sources.versioned import AppendTable, KeyedTable, site_partition_id
from threadmill.streaming.job import StreamJob, deduplicate_stream, build_upsert_writer

_VOTE_COUNTS_SCHEMA = "acceptance bigint, upvotes bigint, downvotes bigint"


class DistinctVoteCounts(StreamJob):
    """Maintains vote counts per post, deduplicating votes no matter how late they are redelivered."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"site string, post_id string, {_VOTE_COUNTS_SCHEMA}"
        self.counts = KeyedTable(
            spark, f"{root}/counts", schema, POST_KEY, site_partition_id()
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        votes_df = stream_df.filter(col("post_id").isNotNull()).select(
            "vote_id", *POST_KEY, "vote_type_id"
        )
        return {
            "counts": build_upsert_writer(
                vote_counts(deduplicate_stream(votes_df, ["vote_id", "site"])),
                self.counts,
            )
        }

    def result(self) -> DataFrame:
        return self.counts.read()


class DailyVotes(StreamJob):
    """Maintains daily vote counts per site. Late votes update their event date; invalid dates are quarantined."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.days = KeyedTable(
            spark,
            f"{root}/days",
            f"site string, vote_date date, vote_count bigint, {_VOTE_COUNTS_SCHEMA}",
            ["site", "vote_date"],
        )
        self.quarantine = AppendTable(spark, f"{root}/quarantine", VOTES.schema)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        votes_df = stream_df.withColumn("vote_date", as_date("creation_date"))
        has_valid_date = col("vote_date").isNotNull()
        daily_counts_df = (
            votes_df.filter(has_valid_date)
            .groupBy(self.days.key)
            .agg(count("*").alias("vote_count"), *vote_count_aggregates())
        )
        return {
            "days": build_upsert_writer(daily_counts_df, self.days),
            "quarantine": build_upsert_writer(
                votes_df.filter(~has_valid_date), self.quarantine
            ),
        }

    def result(self) -> DataFrame:
        return self.days.read()
