"""Test quality counts against a reference implementation, and per-group outlier bounds."""

import random
import re

from tests.llm import by_hand
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, to_tuples
from threadmill.llm import quality, queries


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "a", "b", "é🙂", "#|", "\n", " \n", "\r\n", "\t"]
    texts = [
        " ".join(rng.choices(fragments[: rng.randint(1, 10)], k=rng.randint(0, 90)))
        for _ in range(400)
    ]
    # Boundary case: exactly 30% of the first text's words are repeated, which equals the threshold.
    texts += [
        " ".join(map(str, [*range(9), *range(10, stop), *range(9)]))
        for stop in (52, 51)
    ]
    rows = [*edge_case_rows(), *enumerate(texts, start=100)]

    assessed_df = quality.assess_quality(
        with_conflicting_columns(documents(spark, rows))
    )

    expected = [(doc_id, *by_hand.quality_counts(text)) for doc_id, text in rows]
    assert [row[-1] for row in expected[-2:]] == [False, True]
    actual = to_tuples(assessed_df)
    assert to_multiset(row[:7] for row in actual) == to_multiset(expected)
    assert not any(row[6] and row[7] for row in actual)


def test_drops_labelled_low_quality_and_keeps_clean_documents_without_python_udfs(
    spark, sample_dir
):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    assessed_df = queries.quality_rules(spark, sample_dir)
    confusion_matrix = to_multiset(
        (labels.get(row.doc_id), row.kept)
        for row in assessed_df.collect()
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[1, True] > 300
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(assessed_df)
    )


def test_outlier_bounds_fall_back_from_group_to_language_to_corpus(spark):
    rng = random.Random(2)
    baseline_groups = [
        ("en", "chat", 2, 200),
        ("en", "law", 7, 40),
        ("fi", "news", 7, 20),
        ("fi", None, 7, 20),
    ]
    rows = [
        (0, random_text(rng, 40, syllables), *group)
        for *group, syllables, count in baseline_groups
        for _ in range(count)
    ]
    allows_long_words = {
        ("en", "chat"): False,
        ("en", "law"): True,
        ("en", "rare"): False,
        ("fi", "rare"): True,
    }
    allows_long_words[None, None] = False
    rows += [(1, random_text(rng, 40, 7), *group) for group in allows_long_words] + [
        (2, random_text(rng, 40, 2), "en", "law")
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    filtered_df = quality.drop_low_quality(docs_df)

    assert filtered_df.columns == docs_df.columns
    expected = [
        row for row in rows if row[0] == 0 or row[0] == 1 and allows_long_words[row[2:]]
    ]
    assert to_multiset(map(tuple, filtered_df.collect())) == to_multiset(
        (*row, None, *CONFLICTING_COLUMNS) for row in expected
    )


def test_merged_sketches_from_earlier_batches_provide_bounds_for_new_batch(spark):
    rng = random.Random(3)
    first_batch_df, second_batch_df = (
        documents(spark, [(0, random_text(rng, 40), "en", "a") for _ in range(20)])
        for _ in range(2)
    )
    bounds = quality.compute_outlier_bounds(
        quality.build_signal_sketches(first_batch_df).union(
            quality.build_signal_sketches(second_batch_df)
        )
    )
    uppercase_text = random_text(rng, 40).upper()
    new_batch_df = documents(
        spark,
        [
            (1, random_text(rng, 40), "en", "a"),
            (2, uppercase_text, "en", "a"),
            (3, uppercase_text, "en", "new"),
        ],
    )
    assessed_df = quality.assess_quality(new_batch_df, limits=bounds).select(
        "doc_id", "kept", "unusual"
    )
    assert sorted(to_tuples(assessed_df)) == [
        (1, True, []),
        (2, False, ["capitals"]),
        (3, True, []),
    ]
