"""Test the corpus pipeline stage by stage, and every corpus query on empty tables."""

import inspect
import random

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import by_hand
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, to_multiset, to_tuples
from threadmill.llm import queries
from threadmill.workspace import run_concurrently

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def write_corpus(output_dir, rows) -> str:
    for name, schema in queries.SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows if name == "documents" else []),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    rows = [
        (doc_id + 100, *rest)
        for doc_id, *rest in read_sample_rows(sample_dir, "documents", *columns)
    ]
    long_text = random_text(rng, 3_000)
    rows += (
        rows[:30]
        + edge_case_rows()
        + [(-number, f"{long_text} {number}") for number in range(1, 6)]
    )
    docs_df = queries.read_corpus_table(
        spark, write_corpus(tmp_path, rows), "documents"
    )
    outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs.append(to_tuples(docs_df))
    filtered, exact_deduped, near_deduped, mixed, encoded = outputs

    assert 0.8 * len(rows) < len(filtered) and not any(
        by_hand.quality_counts(row[1])[-1] for row in filtered
    )
    assert to_multiset(exact_deduped) == to_multiset(
        {by_hand.lower_ascii(row[1]): row for row in sorted(filtered)}.values()
    )
    component_ids = by_hand.brute_force_clusters(
        {row[0]: by_hand.simhash(row[1]) for row in exact_deduped}
    )
    assert to_multiset(near_deduped) == to_multiset(
        row for row in exact_deduped if component_ids[row[0]] == row[0]
    )
    assert len(near_deduped) < len(exact_deduped) < len(filtered)
    assert set(mixed) <= set(near_deduped) and set(to_multiset(mixed).values()) == {
        1,
        2,
    }
    words_before, words_after = (
        sum(len(by_hand.words(row[1])) for row in stage_rows)
        for stage_rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    decode = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)
    ).decode
    assert to_multiset(
        (doc_id, decode(ids)) for doc_id, ids, _ in encoded
    ) == to_multiset(row[:2] for row in mixed)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES).values())
def test_stage_output_for_edge_cases_is_unaffected_by_column_conflicts_and_task_retries(
    spark, stage
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    clean_text = random_text(random.Random(2), 50)
    docs_df = documents(
        spark,
        edge_case_rows() + [(None, clean_text), (20, clean_text), (20, clean_text)],
    ).coalesce(2)
    flaky_df = with_conflicting_columns(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    )

    jobs = [lambda df=df: stage(spark, df, "").collect() for df in (docs_df, flaky_df)]
    expected, actual = run_concurrently(spark, *jobs)

    assert expected and to_multiset(repr(row[:5]) for row in actual) == to_multiset(
        repr(row[:5]) for row in expected
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    jobs = [
        lambda query=query: query(spark, data_dir).collect()
        for query in (corpus_pipeline.run, *QUERIES)
    ]
    assert run_concurrently(spark, *jobs) == [[]] * 11
