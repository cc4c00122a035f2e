"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import by_hand
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df
from threadmill.llm import golay, simhash
from threadmill.session import tuned


def test_segments_are_within_three_bits_of_their_codeword():
    segments = np.arange(0, 1 << 23, 101)
    codewords = (
        segments ^ golay._CODEWORD_OFFSETS[golay._compute_syndromes(segments), 0]
    )
    assert (
        not golay._compute_syndromes(codewords).any()
        and np.bitwise_count(segments ^ codewords).max() == 3
    )
    assert (golay.find_nearby_codewords(segments)[:, 0] == codewords >> 11).all()


@pytest.mark.parametrize(
    "start",
    [0, -1, *(random.Random(seed).getrandbits(64) - (1 << 63) for seed in range(6))],
)
def test_fingerprints_within_three_bits_share_a_blocking_key(start):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in (1, 2, 3)
        for bits in combinations(range(64), count)
    ]
    neighbours = np.array(flip_masks, np.uint64).view(np.int64) ^ start
    keys, fingerprints = golay.generate_blocking_keys(neighbours)
    assert set(
        fingerprints[np.isin(keys, golay.generate_blocking_keys(np.array([start]))[0])]
    ) == set(neighbours)


def test_unrelated_fingerprints_rarely_share_a_blocking_key():
    keys, _ = golay.generate_blocking_keys(
        np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 20_000)
    )
    assert len(keys) < 40 * 20_000 and len(keys) - len(np.unique(keys)) < 40


def test_groups_match_brute_force_across_tiles_and_batches(spark, sample_dir):
    rng = random.Random(2)
    base_text = random_text(rng, 300, syllables=3)
    near_duplicates = [f"{base_text} {random_text(rng, 6)}" for _ in range(600)]
    texts = (
        [text for (text,) in read_sample_rows(sample_dir, "documents", "text")]
        + EDGE_CASE_TEXTS
        + near_duplicates
        + [base_text] * 300
    )
    fingerprints = {
        doc_id: by_hand.simhash(text) for doc_id, text in enumerate(texts, start=-5)
    }
    component_ids = by_hand.brute_force_clusters(fingerprints)

    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        actual = to_multiset(
            simhash.find_near_duplicate_groups(
                documents(spark, enumerate(texts, start=-5)), block_size=16
            )
        )

    assert actual == to_multiset(
        (doc_id, f"{bits:016x}", component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, bits in fingerprints.items()
    )


def test_splits_skewed_bucket_into_small_tiles(spark):
    skewed_df = create_df(spark, "bits bigint", zip(range(4_000)))
    tile_sizes_df = (
        simhash._assign_tiles(skewed_df, block_size=500).groupBy("tile").count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 1_200


def test_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    rows = [
        (None, "a b c"),
        (7, "A b  c"),
        (7, "A b  c"),
        (7, "a b c"),
        (7, "x y z"),
        (None, "p q r"),
    ]
    rows += [(2, None), (1, " ")]
    docs_df = with_conflicting_columns(documents(spark, rows))

    groups_df = simhash.find_near_duplicate_groups(docs_df)
    deduped_df = simhash.drop_near_duplicates(docs_df)

    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        [(None, 7), *[(7, 7)] * 4, (None, None), (2, 1), (1, 1)]
    )
    assert deduped_df.columns == docs_df.columns
    actual = (
        (row[0], " ".join(row[1].lower().split()), *row[5:])
        for row in deduped_df.collect()
    )
    assert to_multiset(actual) == to_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in [(7, "a b c"), (7, "x y z"), (None, "p q r"), (1, "")]
    )


def test_rejects_max_distance_unsupported_by_blocking_keys(spark):
    with pytest.raises(ValueError):
        simhash.find_near_duplicate_groups(documents(spark, []), max_distance=4)
