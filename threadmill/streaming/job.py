"""Base class and helpers for streaming jobs, with one checkpoint per query and one table version per micro-batch.

On restart, Spark replays the last unfinished micro-batch with the same batch ID, and table commits are idempotent per
version. Together these give exactly-once results. No job sets a watermark, because records can arrive months late and
must not be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadmill.session import tuned
from threadmill.sources.versioned import AppendTable
from threadmill.workspace import staged

# State never expires, so store it in RocksDB instead of on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Updates the tables under ``root`` from a stream. A new job with the same ``root`` resumes from its checkpoints."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, stream_df: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job with a trigger, such as ``processingTime="5 minutes"``.

        State is stored in RocksDB unless the session configures another state store provider.
        """
        with tuned(
            self.spark,
            {
                key: self.spark.conf.get(key, value)
                for key, value in _ROCKSDB_STATE_SETTINGS.items()
            },
        ):
            return [
                writer.option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def build_upsert_writer(
    updates: DataFrame,
    table: AppendTable,
    after_commit: Callable[[int], None] = lambda version: None,
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch of new or changed rows to ``table``, then calls ``after_commit``."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging forces evaluation even for a replayed batch, which is required to advance the query's state.
        with staged(batch_df, table.spark) as staged_df:
            table.commit(staged_df, batch_id)
        after_commit(batch_id)

    return updates.writeStream.outputMode("update").foreachBatch(commit_batch)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(stream_df: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, keeping the first row that arrives.

    Streaming deduplication has no map-side combine, so a heavily duplicated row would skew the shuffle to one task.
    Dropping exact duplicates within each Arrow batch before the shuffle prevents that.
    """
    return stream_df.mapInArrow(
        _deduplicate_within_batches, stream_df.schema
    ).dropDuplicates(key)
