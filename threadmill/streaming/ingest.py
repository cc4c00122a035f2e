"""Streaming ingestion jobs for raw dump lines and fetched listing pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions import links
from threadmill.model import DUMP_TABLES, POSTS
from threadmill.operators.delivery import (
    line_counts,
    select_malformed_rows,
    parse_dump_lines,
    select_table_rows,
)
from threadmill.operators.xml_lines import FILE_KEY, records
from threadmill.session import task_count
from threadmill.sources.versioned import AppendTable, KeyedTable, site_partition_id
from threadmill.streaming.job import StreamJob, build_upsert_writer
from threadmill.workspace import run_concurrently, staged


class DumpIngestJob(StreamJob):
    """Parses incoming dump lines, appending records to the five dump tables and malformed lines to a quarantine table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.tables = {
            table.name: AppendTable(spark, f"{root}/{table.name}", table.schema)
            for table in DUMP_TABLES
        }
        self.quarantine = AppendTable(
            spark,
            f"{root}/quarantine",
            "site string, file_name string, line_id bigint, raw_text string",
        )
        self.counts = AppendTable(
            spark,
            f"{root}/line_counts",
            "site string, file_name string, record_count bigint, envelope_count bigint, malformed_count bigint",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "lines": parse_dump_lines(stream_df).writeStream.foreachBatch(self._route)
        }

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, self.spark) as parsed:
            routes = [
                (self.tables[table.name], select_table_rows(parsed, table))
                for table in DUMP_TABLES
            ]
            routes += [
                (self.quarantine, select_malformed_rows(parsed)),
                (self.counts, line_counts(parsed)),
            ]
            run_concurrently(
                self.spark,
                *(partial(table.commit, df, batch_id) for table, df in routes),
            )

    def result(self) -> DataFrame:
        """Return the record, envelope and malformed line counts for each file."""
        batch_counts = self.counts.read()
        return batch_counts.groupBy(FILE_KEY).agg(
            *(F.sum(name).alias(name) for name in batch_counts.drop(*FILE_KEY).columns)
        )


class LatestPostsJob(StreamJob):
    """Upserts the latest record (highest ``line_id``) for each post from dump lines, regardless of arrival order."""

    ATTRIBUTES = (
        "PostTypeId",
        "ParentId",
        "CreationDate",
        "ViewCount",
        "OwnerUserId",
        "Tags",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "site string, Id string, line_id bigint, " + ", ".join(
            f"{name} string" for name in self.ATTRIBUTES
        )
        self.posts = KeyedTable(
            spark, f"{root}/posts", schema, ["Id", "site"], site_partition_id()
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        lines = stream_df.filter(col("file_name") == POSTS.file_name).select(
            "site", "line_id", "line_text"
        )
        latest = (
            records(lines, ["Id", *self.ATTRIBUTES])
            .filter(col("Id").isNotNull())
            .groupBy(self.posts.key)
            .agg(max_by(struct("line_id", *self.ATTRIBUTES), "line_id").alias("post"))
            .select(*self.posts.key, "post.*")
        )
        return {"posts": build_upsert_writer(latest, self.posts)}

    def result(self) -> DataFrame:
        return self.posts.read()


class LinkCatalogueJob(StreamJob):
    """Maintains a catalogue of every download link found in incoming pages, with first-seen and last-seen timestamps."""

    def __init__(self, spark: SparkSession, root: str, base_url: str) -> None:
        super().__init__(spark, root)
        self.base_url = base_url
        self.catalogue = KeyedTable(
            spark,
            f"{root}/catalogue",
            "download_link string, platform_name string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
            "page_count bigint",
            ["download_link"],
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Repartition first: parsing a page costs far more than shuffling it, and a micro-batch may be a single file.
        pages = stream_df.repartition(task_count(self.spark), "page_id")
        link_stats = (
            pages.select(
                "fetched_at",
                explode(links.extract_download_hrefs("html")).alias("href"),
            )
            .groupBy(
                links.download_link(self.base_url, col("href")).alias("download_link")
            )
            .agg(
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
                count("*").alias("page_count"),
            )
            .withColumn("platform_name", links.platform_name(col("download_link")))
        )
        return {"catalogue": build_upsert_writer(link_stats, self.catalogue)}

    def result(self) -> DataFrame:
        return self.catalogue.read()
