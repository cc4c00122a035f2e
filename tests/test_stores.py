"""Tests for versioned tables and the merges built on them, including recovery from interrupted writes."""

from datetime import date

import pytest
from pyspark.sql.functions import length, size

from tests.support import to_multiset, create_df
from threadmill.analytics.quality import reconcile_features, validate_posts
from threadmill.model import Dump
from threadmill.plans.history import UserHistory
from threadmill.plans.merge import PostStore, VoteCountStore
from threadmill.sources import versioned
from threadmill.sources.tables import read_dump
from threadmill.sources.versioned import KeyedTable

SCHEMA = "name string, amount bigint"


class SimulatedCrash(Exception):
    pass


def stop(*arguments):
    raise SimulatedCrash


def make_lines_df(spark, file_name, *texts):
    return create_df(
        spark,
        "dump_lines",
        [(line_id, "a", file_name, text) for line_id, text in enumerate(texts)],
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], snapshot_every=2)
    changes = [
        ({"a": 1, "b": 1}, []),
        ({"b": None, "c": 2}, ["a"]),
        ({"a": 3}, ["c"]),
        ({}, []),
        ({"c": 5}, ["b", "z"]),
    ]
    changes.append(({"b": 6}, []))
    states = [{}]
    for version, (upserts, deletes) in enumerate(changes):
        assert table.commit(
            create_df(spark, SCHEMA, upserts.items()),
            version,
            create_df(spark, SCHEMA, zip(deletes)),
        )
        states.append(
            {
                name: amount
                for name, amount in (states[-1] | upserts).items()
                if name not in deletes
            }
        )
    assert not table.commit(create_df(spark, SCHEMA, [("again", 9)]), 1)
    assert len(list((tmp_path / "snapshots").iterdir())) == 2
    assert [to_multiset(table.read(before=version)) for version in range(7)] == [
        to_multiset(state.items()) for state in states
    ]


def test_only_frequently_updated_partitions_are_snapshotted(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["name"], length("name"), snapshot_every=2
    )
    for version, upserts in enumerate(
        [{"a": 0, "b": 0, "quiet": 0}, {"a": 1}, {"a": 2}]
    ):
        table.commit(create_df(spark, SCHEMA, upserts.items()), version)
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("snapshots/*/part=*")
    ] == ["part=1"]
    assert to_multiset(table.read()) == to_multiset([("a", 2), ("b", 0), ("quiet", 0)])
    assert to_multiset(table.read(parts={5})) == to_multiset([("quiet", 0)])


def test_user_history_closes_and_reopens_versions_and_ignores_replayed_dump(
    spark, tmp_path
):
    history, (march, june, july) = UserHistory(spark, str(tmp_path)), (
        date(2024, month, 1) for month in (3, 6, 7)
    )
    initial_users = create_df(
        spark,
        "qa_users",
        [("a", "1", None), ("a", "1", None), ("a", "2", "5"), ("b", "1"), ("a", None)],
    )
    updated_lines = make_lines_df(
        spark,
        "Users.xml",
        '<row Id="1" Reputation="" />',
        '<row Id="2" Reputation="5" />',
    )
    unchanged = [("a", "2", "5", march, None), ("b", "1", None, march, None)]

    def read_versions():
        return to_multiset(history.read().drop("creation_date", "last_access_date"))

    for _ in ("apply", "repeat"):
        history.apply(initial_users, march)
        history.apply_lines(updated_lines, june)
        assert read_versions() == to_multiset(
            [*unchanged, ("a", "1", None, march, june), ("a", "1", "", june, None)]
        )
    history.apply(initial_users, july)
    assert read_versions() == to_multiset(
        [*unchanged, ("a", "1", None, march, None), ("a", "1", "", june, july)]
    )


def test_merge_is_atomic_and_safe_to_rerun(spark, tmp_path, monkeypatch):
    store = PostStore(spark, str(tmp_path))
    store.initialize(
        create_df(
            spark,
            "qa_posts",
            [("a", "1", "1"), ("a", "1", "1"), ("a", "2", "2"), ("b", "1", "1")],
        )
    )
    records = (
        '<row Id="1" PostTypeId="9" />',
        '<row Id="1" />',
        '<row Id="3" PostTypeId="" />',
    )
    lines = make_lines_df(spark, "Posts.xml", *records)
    before = to_multiset(store.table.read())

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(versioned, "create_file", stop)
        store.merge(lines)
    assert to_multiset(store.table.read()) == before

    for new_post_status in ("inserted", "matched"):
        store.merge(lines)
        expected = [
            ("a", "1", None, "matched"),
            ("a", "2", "2", "vanished"),
            ("a", "3", "", new_post_status),
        ]
        merged = store.table.read().select("site", "post_id", "post_type_id", "status")
        assert to_multiset(merged) == to_multiset([*expected, ("b", "1", "1", "kept")])


def test_new_votes_are_counted_exactly_once_after_crash_and_redelivery(
    spark, tmp_path, monkeypatch
):
    store = VoteCountStore(spark, str(tmp_path))
    store.initialize(
        create_df(spark, "qa_votes", [("a", "1", "7", "2"), ("b", "2", "7", "3")])
    )
    votes = [
        '<row Id="1" PostId="7" VoteTypeId="3" />',
        *['<row Id="2" PostId="7" VoteTypeId="2" />'] * 2,
    ]
    lines = make_lines_df(
        spark, "Votes.xml", *votes, '<row Id="3" PostId="8" />', '<row PostId="9" />'
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.counts, "commit", stop)
        store.apply(lines)
    for _ in ("resume", "repeat"):
        store.apply(lines)
        expected = [
            ("a", "7", 0, 3, 0, 2),
            ("a", "8", 0, 0, 0, 1),
            ("b", "7", 0, 0, 1, 0),
        ]
        assert to_multiset(store.counts.read()) == to_multiset(expected)


def test_validation_routes_every_post_to_exactly_one_table(
    spark, tmp_path, awkward_dir
):
    posts = read_dump(spark, awkward_dir).posts
    violations = validate_posts(posts, str(tmp_path / "posts"))
    clean, quarantine = (
        spark.read.parquet(f"{tmp_path}/posts/verdict={name}")
        for name in ("clean", "quarantine")
    )
    assert to_multiset(clean.union(quarantine).drop("broken_rules")) == to_multiset(
        posts.distinct()
    )
    assert to_multiset(quarantine.select("site", "post_id")) == to_multiset(
        violations.select("site", "post_id").distinct()
    )
    assert clean.filter(size("broken_rules") > 0).isEmpty()


def test_reconciliation_counts_votes_and_comments_with_null_post_id_as_lost(spark):
    dump = Dump.of(
        posts=create_df(spark, "qa_posts", [("a", "1", "1", None, None, None, "7")]),
        users=create_df(spark, "qa_users", [("a", "7"), ("a", "7")]),
        votes=create_df(
            spark,
            "qa_votes",
            [("a", "1", "1", "2"), ("a", "2", None, "2"), ("a", "3", "9", "2")],
        ),
        comments=create_df(
            spark, "qa_comments", [("a", "1", None), ("b", "1", None), ("b", "2", None)]
        ),
    )
    expected = [
        ("a", "upvotes", 3, 2, 1, 2),
        ("a", "comment_count", 1, 1, 0, 0),
        ("b", "comment_count", 2, 2, 0, 0),
    ]
    assert to_multiset(reconcile_features(dump)) == to_multiset(expected)
