"""Test exact deduplication against reference SQL and a dictionary-based implementation."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from tests.llm import by_hand
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb, to_tuples
from threadmill.llm import exact_dedup, queries
from threadmill.statements import get_query_sql

ROWS = [
    *edge_case_rows(),
    (20, "oNE"),
    (21, "É"),
    (22, "é"),
    (23, "Éa"),
    (24, "ÉA"),
    (None, "one"),
]
ROWS += [(100 + number, "a Third of all rows") for number in range(300)]


def test_query_matches_reference_sql(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = pa.table(connection.sql(get_query_sql(queries.exact_dedup)))
    actual = queries.exact_dedup(spark, sample_dir)
    assert actual.columns == expected.schema.names and to_multiset(
        actual
    ) == to_multiset(to_tuples(expected))


@pytest.mark.parametrize(
    "digest, digest_by_hand",
    [
        (exact_dedup.sha256, lambda text: hashlib.sha256(text.encode()).hexdigest()),
        (length, len),
    ],
    ids=["sha256", "colliding"],
)
def test_groups_by_content_despite_hash_collisions(spark, digest, digest_by_hand):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[by_hand.lower_ascii(text)].append(doc_id)
    max_id_by_text = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    expected = [
        (
            doc_id,
            max_id_by_text[text],
            len(ids),
            doc_id == max_id_by_text[text],
            digest_by_hand(text),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    docs_df = with_conflicting_columns(documents(spark, ROWS).repartition(4))
    assert to_multiset(
        exact_dedup.find_duplicate_groups(docs_df, salts=5, digest=digest)
    ) == to_multiset(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (3, None),
        (0, ""),
        (None, "b"),
        (None, "B"),
        (4, "c"),
        (4, "C"),
        (4, "d"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = exact_dedup.drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = (
        (row[0], row[1] and row[1].upper(), *row[5:]) for row in deduped_df.collect()
    )
    assert to_multiset(actual) == to_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, "A"), (3, None), (None, "B"), (4, "C"), (4, "D")]
    )
