"""Scalability tests: skew handling, column pruning, predicate pushdown and the shared checkpoint directory."""

import random
import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from tests.support import to_multiset, read_files, get_executed_plan, create_df
from threadmill.analytics import queries as reports
from threadmill.graph.network import join_node
from threadmill.model import Dump
from threadmill.operators.features import post_features
from threadmill.operators.joins import lookup_join, make_site_filter
from threadmill.operators.ordering import top_n_per_group, with_running_totals
from threadmill.session import tuned
from threadmill.sources.named_files import write_binary_files, write_ordered_files
from threadmill.sources.tables import read_dump, create_string_table
from threadmill.workspace import checkpoint, new_scratch_path, get_checkpoint_dir

# Scale down the thresholds so that thousands of rows get the same query plans as billions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, hot_value):
    """Create a 60,000-row DataFrame in which a third of the rows have ``hot_value`` as their ``key``."""
    key = when(col("id") % 3 == 0, hot_value).otherwise(col("id"))
    return spark.range(0, 60_000, numPartitions=16).select(
        "id", key.alias("key"), md5(F.bin("id")).alias("text")
    )


def max_partition_share(df) -> float:
    sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


def test_skew_join_applies_between_two_aggregations(spark):
    skewed_df = make_skewed_df(spark, 1)
    lookup_df = skewed_df.groupBy("key").count()
    joined_dfs = lookup_join(skewed_df, lookup_df, ["key"], "left"), join_node(
        skewed_df, "key", lookup_df.toDF("node", "count")
    )
    with tuned(spark, CLUSTER_LIKE_CONF):
        for joined_df in joined_dfs:
            assert "skew=true" in get_executed_plan(
                joined_df.groupBy("key").agg(F.max("text"), F.sum("count"))
            )


@pytest.mark.parametrize(
    "column, hot_value", [("owner_user_id", None), ("owner_user_id", 1), ("post_id", 1)]
)
def test_features_use_skew_join_for_null_owners_hot_authors_and_duplicate_posts(
    spark, sample_dir, column, hot_value
):
    sample = read_dump(spark, sample_dir)
    site = lit(sample.votes.first().site)
    exprs = {name: col("text") for name in sample.posts.columns} | {
        "site": site,
        column: col("key"),
    }
    posts = make_skewed_df(spark, hot_value).select(
        *(expr.cast("string").alias(name) for name, expr in exprs.items())
    )
    dump = Dump.of(
        posts=posts,
        users=sample.users,
        votes=sample.votes,
        comments=sample.comments,
        badges=sample.badges,
    )
    with tuned(spark, CLUSTER_LIKE_CONF):
        assert "skew=true" in get_executed_plan(post_features(dump))


def test_features_balance_partitions_for_heavily_duplicated_user(spark, sample_dir):
    sample = read_dump(spark, sample_dir)
    exprs = {name: col("text") for name in sample.users.columns} | {
        "site": lit("a"),
        "user_id": col("key"),
    }
    users = make_skewed_df(spark, 0).select(
        *(expr.cast("string").alias(name) for name, expr in exprs.items())
    )
    posts = create_df(
        spark,
        "qa_posts",
        [("a", str(i), "1", None, None, None, owner) for i, owner in enumerate("002x")],
    )
    dump = Dump.of(
        posts=posts,
        users=users,
        votes=sample.votes,
        comments=sample.comments,
        badges=sample.badges,
    )
    with tuned(spark, CLUSTER_LIKE_CONF):
        assert post_features(dump).count() == 2 * 20_000 + 2
        assert max_partition_share(post_features(dump)) < 0.12


def test_running_totals_are_exact_and_balanced_for_skewed_group(spark):
    rng = random.Random(1)
    sizes = {"a": 1, "b": 4_000, "c": 7, "d": 900}
    groups = {
        name: [rng.choice([None, 0, 3, -2]) for _ in range(size)]
        for name, size in sizes.items()
    }
    rows = [
        (name, position, weight)
        for name, weights in groups.items()
        for position, weight in enumerate(weights)
    ]
    sums = {
        name: list(accumulate(weight or 0 for weight in weights))
        for name, weights in groups.items()
    }
    with tuned(spark, CLUSTER_LIKE_CONF):
        df = create_df(
            spark,
            "name string, place bigint, weight bigint",
            rng.sample(rows, len(rows)),
        )
        totals = with_running_totals(df, ["name"], ["place"], so_far=col("weight"))
        assert to_multiset(totals) == to_multiset(
            (*row, sums[row[0]][row[1]], sums[row[0]][-1]) for row in rows
        )
        assert max_partition_share(totals) < 0.12


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_n_per_group(make_skewed_df(spark, 1), ["key"], ["id"], 3, "place")
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_features_avoid_python_udfs_and_prune_columns(spark, sample_dir):
    with tuned(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(post_features(read_dump(spark, sample_dir)))
    scanned_tables = re.findall(r"Location: [^\n]*?/qa_(\w+)\.parquet", plan)
    assert sorted(scanned_tables) == [
        "badges",
        "comments",
        "posts",
        "posts",
        "users",
        "users",
        "votes",
    ]
    assert (
        "struct<site:string,owner_user_id:string>" in plan
        and "struct<site:string,user_id:string>" in plan
    )
    assert not re.search(
        "Python|Arrow|title|vote_id|comment_id|badge_name|Cartesian|NestedLoop", plan
    )


def test_post_deduplication_preserves_column_pruning(spark, sample_dir):
    plan = get_executed_plan(reports.contribution_inequality(spark, sample_dir))
    assert "ReadSchema: struct<site:string,post_id:string,owner_user_id:string>" in plan


def test_site_filter_uses_pushdown_for_few_sites_and_join_for_many(spark, awkward_dir):
    posts = read_dump(spark, awkward_dir).posts
    sites = create_string_table(spark, site=["007", "hobby", "007"])
    pushdown_df = make_site_filter(sites)(posts)
    joined_df = make_site_filter(sites, max_listed=1)(posts)
    assert "PushedFilters: [In(site" in get_executed_plan(pushdown_df)
    assert (
        to_multiset(pushdown_df)
        == to_multiset(joined_df)
        == to_multiset(posts.filter("site in ('007', 'hobby')"))
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "anything").startswith(checkpoint_dir)
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_file_writes_are_idempotent_under_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    numbers = spark.range(0, 40, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    text = col("id").cast("string")

    write_binary_files(
        numbers.withColumns({"name": text, "content": text.cast("binary")}),
        str(tmp_path / "each"),
    )
    write_ordered_files(
        numbers.withColumns({"name": lit("all"), "text": text}),
        ["id"],
        str(tmp_path / "joined"),
    )

    assert read_files(tmp_path / "each") == {
        str(number): b"%d" % number for number in range(40)
    }
    assert read_files(tmp_path / "joined") == {
        "all": b"".join(b"%d\n" % number for number in range(40))
    }


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_overlapping_tuned_contexts_restore_session_conf(spark):
    key = "spark.sql.shuffle.partitions"
    first = tuned(spark, {key: 3})
    second = tuned(spark, {key: 3})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == "8"
