"""Test source mixing against a reference allocation, and the splitting tree against the hypergeometric distribution."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from tests.llm import by_hand
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, create_df, to_tuples
from threadmill.llm import queries
from threadmill.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from threadmill.llm.splitting_tree import sample_hypergeometric, split_quotas


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *(lit(number).cast("bigint") for number in (30, 12, 22)), col("id")
    )
    observed_counts = to_multiset(spark.range(20_000).select(sample_col))
    expected_pmf = {
        (k,): math.comb(12, k) * math.comb(18, 22 - k) / math.comb(30, 22)
        for k in range(4, 13)
    }
    assert observed_counts.keys() <= expected_pmf.keys()
    assert {k: observed_counts[k] / 20_000 for k in expected_pmf} == pytest.approx(
        expected_pmf, abs=0.01
    )


def test_quota_split_is_exact_balanced_and_matches_shuffle_variance(spark):
    quotas, n_shards = [70_001, 0, 3, 30_000], 300
    ranges = to_tuples(
        split_quotas(
            create_df(spark, "source_no int, quota bigint", enumerate(quotas)),
            n_shards,
            seed=1,
        )
    )

    slots_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source, start, count in ranges:
        slots_by_source[source] += range(start, start + count)
        shard_sizes[shard] += count
    assert [sorted(slots_by_source[source]) for source in range(4)] == [
        list(range(quota)) for quota in quotas
    ]
    assert sorted(shard_sizes) == list(range(n_shards)) and set(
        shard_sizes.values()
    ) == {333, 334}
    stddev = np.std([count for _, source, _, count in ranges if source == 3])
    assert stddev == pytest.approx(math.sqrt(333 * 0.3 * 0.7), rel=0.15)


def assert_matches_target_mix(plan_rows: list[tuple], input_rows: list[tuple]) -> None:
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, source in input_rows:
        source_sizes[source] += len(by_hand.words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(by_hand.words(text)))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = by_hand.mix_targets(
        source_sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    expected = [
        (doc_id, len(by_hand.words(text)), source_sizes[source])
        for doc_id, text, source in input_rows
    ]
    assert to_multiset(row[:3] for row in plan_rows) == to_multiset(expected)
    for _, doc_size, _, target, planned_words, source, shards in plan_rows:
        assert (
            target == pytest.approx(targets[source], rel=1e-12)
            and planned_words == doc_size * len(shards) <= 2 * doc_size
        )
        sampled_words[source] += planned_words
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_sample_mix_meets_targets_deterministically_without_python_udfs(
    spark, sample_dir
):
    plan_df = queries.source_mixing(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(plan_df)
    )
    assert_matches_target_mix(
        to_tuples(plan_df),
        read_sample_rows(sample_dir, "documents", "doc_id", "text", "source"),
    )
    repartitioned_df = queries.read_corpus_table(
        spark, sample_dir, "documents"
    ).repartition(5)
    rerun_df = plan_mix(
        repartitioned_df,
        assign_cyclic_weights(repartitioned_df, queries.SOURCE_WEIGHTS),
        queries.MIX,
    )
    assert sorted(to_tuples(rerun_df)) == sorted(to_tuples(plan_df))


def test_mix_meets_targets_for_edge_case_rows_and_sources(spark):
    rng = random.Random(5)
    rows = [(*row, "odd") for row in edge_case_rows()] + [(50, None, "wordless")]
    rows += [
        (
            100 + i,
            random_text(rng, rng.randint(1, 900)),
            rng.choice([None, "", "Z", "a", "é"]),
        )
        for i in range(400)
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
        )
    )
    assert_matches_target_mix(
        to_tuples(
            plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), queries.MIX)
        ),
        rows,
    )


def test_mix_matches_plan_and_each_shard_is_a_shuffled_sample(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, random_text(rng, 10), None, "abbbx"[doc_id % 5])
        for doc_id in range(2_000)
    ] + [(0, "repeated row", None, "a")] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights_df = create_df(
        spark,
        "source string, weight int",
        [("a", 1), ("b", 1), ("x", None), ("absent", 9)],
    )
    config = MixConfig(total_share=0.9, max_epochs=3, min_shards=3, block_words=20)

    mixed_df = mix_documents(docs_df, weights_df, config, shard_column="part")

    assert mixed_df.columns == [*docs_df.columns, "part"]
    actual = list(map(tuple, mixed_df.collect()))
    plan_df = plan_mix(docs_df, weights_df, config).select("doc_id", explode("shards"))
    assert to_multiset((row[0], row[-1]) for row in actual) == to_multiset(plan_df)
    assert {row[:-1] for row in actual} <= {
        (*row, None, *CONFLICTING_COLUMNS) for row in rows
    }
    for shard in range(3):
        sources = "".join(row[3] for row in actual if row[-1] == shard)
        n_words = sum(len(row[1].split()) for row in actual if row[-1] == shard)
        assert n_words == pytest.approx(6_000, abs=2 * config.block_words)
        assert "x" not in sources and sources[:200].count("a") == pytest.approx(
            100, abs=30
        )
