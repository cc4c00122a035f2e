"""Query entry points for the streaming jobs. Each streams all available input from a data directory, then stops.

By default, a job starts with empty state under the session's checkpoint directory. Pass the same ``root`` again to
resume it and process only the files added to the source table since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from threadmill.settings import BASE_URL
from threadmill.sources.tables import read_dump, stream_table
from threadmill.streaming.features import PostFeaturesJob, union_activity_streams
from threadmill.streaming.ingest import DumpIngestJob, LatestPostsJob, LinkCatalogueJob
from threadmill.streaming.posts import QuickAnswersJob, TrendingTagsJob
from threadmill.streaming.sessions import CommentSessions
from threadmill.streaming.votes import DailyVotes, DistinctVoteCounts
from threadmill.workspace import new_scratch_path


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load records into their tables, quarantine malformed lines, and return line counts by file and kind."""
    job = DumpIngestJob(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "dump_lines"))


def stream_post_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert posts from the dump lines and return the latest version of each."""
    job = LatestPostsJob(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "dump_lines"))


def stream_new_links(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return every download link ever listed, with when it was first and last seen."""
    job = LinkCatalogueJob(spark, root or new_scratch_path(spark, "stream"), BASE_URL)
    return job.catch_up(stream_table(spark, data_dir, "listing_pages"))


def stream_distinct_vote_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return vote counts per post after deduplicating redelivered votes."""
    job = DistinctVoteCounts(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "qa_votes"))


def stream_daily_votes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return vote counts per site and vote date, including late-arriving votes."""
    job = DailyVotes(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "qa_votes"))


def stream_trending_tags(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return trending tags and their question counts over four-week sliding windows."""
    job = TrendingTagsJob(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "qa_posts"))


def stream_quick_answers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the answers posted within 24 hours of their question."""
    job = QuickAnswersJob(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "qa_posts"))


def stream_comment_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each user's comments and return the sessions."""
    job = CommentSessions(spark, root or new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "qa_comments"))


def stream_post_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the post feature table, reading votes, comments and badges as streams."""
    job = PostFeaturesJob(spark, root or new_scratch_path(spark, "stream"))
    dump = read_dump(spark, data_dir)
    job.initialize(dump.posts, dump.users)
    activity_streams = (
        stream_table(spark, data_dir, table_name)
        for table_name in ("qa_votes", "qa_comments", "qa_badges")
    )
    return job.catch_up(union_activity_streams(*activity_streams))
