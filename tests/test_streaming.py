"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries, input order and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from tests.support import create_arrow_table, to_multiset, to_tuples
from threadmill.model import DUMP_TABLES
from threadmill.operators.delivery import Delivery, select_malformed_rows
from threadmill.sources.tables import SCHEMAS, read_table, stream_table
from threadmill.streaming import queries
from threadmill.streaming.features import PostFeaturesJob
from threadmill.streaming.ingest import DumpIngestJob
from threadmill.streaming.sessions import CommentSessions
from threadmill.streaming.votes import DailyVotes

SOURCE_TABLES = {
    "stream_dump_ingest": ["dump_lines"],
    "stream_post_upsert": ["dump_lines"],
    "stream_new_links": ["listing_pages"],
    "stream_distinct_vote_counts": ["qa_votes"],
    "stream_daily_votes": ["qa_votes"],
    "stream_trending_tags": ["qa_posts"],
    "stream_quick_answers": ["qa_posts"],
    "stream_comment_sessions": ["qa_comments"],
    "stream_post_features": ["qa_votes", "qa_comments", "qa_badges"],
}


def append_file(data_dir, table_name, rows):
    """Append ``rows`` to a table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def drop_last_commit(job_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def fail(*args):
    raise OSError("made-up storage failure")


def test_ingested_tables_match_batch_load(spark, tmp_path, awkward_dir):
    job = DumpIngestJob(spark, str(tmp_path))
    job.catch_up(stream_table(spark, awkward_dir, "dump_lines"))
    delivery = Delivery.from_lines(read_table(spark, awkward_dir, "dump_lines"))
    for table in DUMP_TABLES:
        assert to_multiset(job.tables[table.name].read()) == to_multiset(
            delivery.dump.read(table).drop("line_id")
        )
    assert to_multiset(job.quarantine.read()) == to_multiset(
        select_malformed_rows(delivery.parsed)
    )


def test_late_comment_merges_two_stored_sessions(spark, tmp_path):
    for times in (
        ["10:00:00.000", "11:00:00.000", "11:30:00.001"],
        ["10:30:00.000"],
        ["09:45:00.000"],
    ):
        append_file(
            tmp_path,
            "qa_comments",
            [("a", None, None, "1", f"2021-01-01T{time}") for time in times],
        )
    job = CommentSessions(spark, str(tmp_path / "job"))

    sessions = job.catch_up(
        stream_table(spark, str(tmp_path), "qa_comments", max_batch_bytes=1)
    )

    assert job.sessions.versions() == [0, 1, 2]
    spans = sorted(
        (f"{start:%H:%M}", f"{end:%H:%M}", count)
        for _, _, start, end, count in to_tuples(sessions)
    )
    assert spans == [("09:45", "11:00", 4), ("11:30", "11:30", 1)]


def test_votes_without_valid_timestamp_are_quarantined(spark, tmp_path):
    invalid_votes = [
        ("a", "2", "7", "2", "2021-02-30T00:00:00.000"),
        ("a", "3", "7", "2", None),
    ]
    append_file(
        tmp_path,
        "qa_votes",
        [("a", "1", "7", "2", "2021-02-03T00:00:00.000"), *invalid_votes],
    )
    job = DailyVotes(spark, str(tmp_path / "job"))
    assert job.catch_up(stream_table(spark, str(tmp_path), "qa_votes")).count() == 1
    assert to_multiset(job.quarantine.read()) == to_multiset(invalid_votes)


def test_new_badge_updates_only_its_owners_posts(spark, tmp_path):
    post_owners = [("a", "1", "5"), ("a", "2", "5"), ("a", "5", "6"), ("b", "1", "5")]
    append_file(
        tmp_path,
        "qa_posts",
        [
            (site, post, None, None, None, None, owner)
            for site, post, owner in post_owners
        ],
    )
    append_file(tmp_path, "qa_badges", [("a", "1", "5")])
    for table in ("qa_users", "qa_votes", "qa_comments"):
        append_file(tmp_path, table, [])

    queries.stream_post_features(spark, str(tmp_path), str(tmp_path / "job"))

    updated_df = PostFeaturesJob(spark, str(tmp_path / "job")).rows.read_version(1)
    assert to_multiset(
        updated_df.select("site", "post_id", "badge_count")
    ) == to_multiset([("a", "1", 1), ("a", "2", 1)])


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, awkward_dir
):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    queries.stream_distinct_vote_counts(spark, awkward_dir, str(tmp_path))
    assert list(tmp_path.glob("_checkpoints/*/state/*/*/*.changelog")) and not list(
        tmp_path.rglob("*.delta")
    )
    assert spark.conf.get(conf_key, None) is None
