"""Test patience diff against its definition, and line deduplication on injected duplicate blocks."""

import random
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, to_tuples
from threadmill.llm import queries
from threadmill.llm.line_dedup import find_duplicate_lines, remove_repeated_blocks
from threadmill.llm.patience import align_lines, find_common_blocks


def lcs_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths = lengths[:]
        for j, right_line in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_line == right_line
                else max(prev_lengths[j + 1], lengths[j])
            )
    return lengths[-1]


@settings(max_examples=400, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 9)) | st.lists(st.integers(0, 15), unique=True)] * 2)
def test_alignment_is_common_subsequence_and_longest_for_unique_lines(left, right):
    matches = align_lines(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))
    assert bool(matches) == bool(set(left) & set(right))
    if len(set(left)) == len(left) and len(set(right)) == len(right):
        assert len(matches) == lcs_length(left, right)


def test_alignment_prefers_unique_lines_over_repeated_lines():
    assert find_common_blocks("x...Uy", "zU...w") == [[4]]
    assert find_common_blocks("abXcd", "abcYd") == [[0, 1], [3], [4]]


def test_aligns_long_texts_fully_regardless_of_line_order():
    right = list(range(40_000))
    for left in (
        [line if line % 2 else -1 for line in right],
        [7] * 40_000,
        right[20_000:] + right[:20_000],
    ):
        assert find_duplicate_lines(left, [9] * len(left), right, 8) == [
            i for i, line in enumerate(left) if line >= 0
        ]


def test_finds_all_consecutive_repeats_of_short_line_block():
    for copies in (2, 10_000):
        assert find_duplicate_lines(
            [1, 2, 3] * copies, [3] * 3 * copies, [1, 2, 3], 8
        ) == list(range(3 * copies))


@settings(max_examples=400, deadline=None, database=None)
@given(
    *[st.lists(st.sampled_from([0, 1, 3, 4, 8]), max_size=25)] * 2, st.integers(1, 9)
)
def test_flags_exactly_the_lines_in_common_blocks(left, right, min_words):
    """Each line's word count also serves as its identifier."""
    right_blocks = {
        tuple(right[start:stop])
        for start, stop in combinations(range(len(right) + 1), 2)
    }
    expected = set()
    for start, stop in combinations(range(len(left) + 1), 2):
        if (
            sum(left[start:stop]) >= min_words
            and tuple(left[start:stop]) in right_blocks
        ):
            expected.update(range(start, stop))
    assert find_duplicate_lines(left, left, right, min_words) == sorted(expected)


def test_removes_duplicate_blocks_from_later_documents_only(spark):
    rng = random.Random(1)
    a, b, c, d, footer = (random_text(rng, 12, 3) for _ in range(5))
    cases = [
        (20, [a, "", "Yes.", b, c], [a, "", "Yes.", b, c]),
        (21, ["new", a, "", "Yes.", b, d, c], ["new", d]),
        (22, [d, "own", "Yes.", "words"], ["own", "Yes.", "words"]),
        (23, [a, "", "Yes.", b, c], []),
        (23, [a, "", "Yes.", b, c], []),
        (24, ["One"], []),
        (25, [a.upper(), a.upper()], [a.upper(), a.upper()]),
        (26, [c, "moved", a, "twice", a], ["moved", "twice"]),
        (None, [a, b], [a, b]),
        (99, [footer], [footer]),
        *((100 + i, [f"page {i}", footer], [f"page {i}"]) for i in range(500)),
    ]
    rows = edge_case_rows() + [(doc_id, "\n".join(lines)) for doc_id, lines, _ in cases]

    result = remove_repeated_blocks(
        with_conflicting_columns(documents(spark, rng.sample(rows, len(rows))))
    )

    expected = [(doc_id, text or "") for doc_id, text in edge_case_rows()] + [
        (doc_id, "\n".join(expected_lines)) for doc_id, _, expected_lines in cases
    ]
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(expected)


def remaining_lines(spark, texts: list[list[str]]) -> list[list[str]]:
    result = remove_repeated_blocks(documents(spark, enumerate(map("\n".join, texts))))
    return [
        text.splitlines()
        for _, text in sorted(to_tuples(result.select("doc_id", "text")))
    ]


def test_removes_block_whose_lines_first_appear_in_different_documents(spark):
    menu = ["Back to top", "Read our story", "Get in touch"]
    first_occurrences = [
        [line, f"own{i}"] for i, line in enumerate([*menu, "Up", "Down"])
    ]
    texts = [
        *first_occurrences,
        [*menu, "first", "Up", "Down"],
        ["second", *menu],
        ["Up", "Down"],
    ]
    assert remaining_lines(spark, texts) == [*texts[:-2], ["second"], []]


def test_removes_short_lines_above_document_frequency_threshold(spark):
    cases = [
        (["All rights reserved."], 60, True),
        (["Share this page now"], 3, True),
        (["Home", "", "Contact"], 5, True),
        (["Advertisement"], 51, True),
        (["Yes."], 50, False),
        (["Thank you."], 4, False),
        (["It was the best of all days."], 2, False),
    ]
    texts, expected = [], []
    for shared_lines, n_docs, should_remove in cases:
        for doc_index in range(n_docs):
            unique_line = f"own{len(texts)}"
            texts.append([unique_line, *shared_lines])
            expected.append(
                [unique_line]
                if should_remove and doc_index
                else [unique_line, *shared_lines]
            )
    assert remaining_lines(spark, texts) == expected


def test_document_frequency_ignores_repeats_within_document_and_duplicate_rows(spark):
    rows = [(1, "\n".join(["Thank you."] * 60)), *[(2, "own\nThank you.")] * 60]
    assert to_multiset(
        remove_repeated_blocks(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(rows)


def test_removes_long_duplicate_lines_and_keeps_first_occurrences_in_sample(
    spark, sample_dir
):
    results_by_id = {
        row[0]: row[1:] for row in to_tuples(queries.line_dedup(spark, sample_dir))
    }
    seen = set()
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        lines, (deduped_text, n_lines, removed_indices) = text.split(
            "\n"
        ), results_by_id.pop(doc_id)
        assert (deduped_text, n_lines) == (
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices),
            len(lines),
        )
        duplicate_indices = {i for i, line in enumerate(lines) if line in seen}
        assert (
            {i for i in duplicate_indices if len(by_hand.words(lines[i])) >= 8}
            <= set(removed_indices)
            <= duplicate_indices
        )
        seen.update(lines)
    assert not results_by_id
