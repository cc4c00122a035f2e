"""Exact token counts without token ids: count pieces once per distinct pre-token, then join to the frequencies.

The join has two paths. A bounded set of the most common pre-tokens, estimated from a sample, is broadcast with its
piece counts and resolved during the scan. This removes the hot keys and most of the rows. The remaining pre-tokens go
through a shuffle join. The sample only determines which path a pre-token takes and never affects the counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StructType

from threadmill.llm.batches import slice_batches
from threadmill.llm.columns import select_document_texts
from threadmill.llm.pre_tokens import TokenizerLoader, make_tokenizer_loader
from threadmill.operators.joins import lookup_join, union_by_name
from threadmill.session import tuned
from threadmill.workspace import materialize

_SAMPLED_DOCUMENTS = 30_000
_MAX_COMMON_BYTES = 32
# Each batch of texts is held both off-heap and in the Python worker, so it should be no larger than a slice.
_BATCH_BYTES = 4_000_000


def _count_pre_token_frequencies(
    batches: Iterator[pa.RecordBatch], load_tokenizer: TokenizerLoader
) -> Iterator[tuple]:
    """Yield each slice, its distinct pre-tokens, and a sparse COO matrix as row, pre-token and frequency arrays."""
    tokenizer = None
    for batch in slice_batches(batches, "text"):
        tokenizer = tokenizer or load_tokenizer()
        words, word_pre_tokens = tokenizer.cut(batch["text"])
        encoded = word_pre_tokens.values.dictionary_encode()
        row_codes = words.expand(
            pa.ListArray.from_arrays(word_pre_tokens.offsets, encoded.indices)
        )
        occurrences = (
            row_codes.value_parent_indices().to_numpy().astype(np.int64) << 32
            | row_codes.values.to_numpy()
        )
        packed_indices, frequencies = np.unique(occurrences, return_counts=True)
        yield batch, encoded.dictionary, packed_indices >> 32, packed_indices & 0xFFFFFFFF, frequencies


def _with_piece_counts(
    pre_tokens: DataFrame, load_tokenizer: TokenizerLoader
) -> DataFrame:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or load_tokenizer()
            yield batch.append_column("pieces", tokenizer.count(batch["pre_token"]))

    return pre_tokens.select("pre_token").mapInArrow(
        count_pieces, "pre_token string, pieces int"
    )


def _collect_common_pre_tokens(
    texts: DataFrame, load_tokenizer: TokenizerLoader, max_common: int
) -> pa.Table:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pre_tokens, _, columns, _ in _count_pre_token_frequencies(
            batches, load_tokenizer
        ):
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens,
                    "holders": np.bincount(columns, minlength=len(pre_tokens)),
                }
            )

    sample = texts.select("text").sample(
        min(1.0, _SAMPLED_DOCUMENTS / max(texts.count(), 1)), seed=0
    )
    doc_frequencies = sample.mapInArrow(
        count_documents, "pre_token string, holders bigint"
    )
    candidates = doc_frequencies.filter(octet_length("pre_token") <= _MAX_COMMON_BYTES)
    ranked = (
        candidates.groupBy("pre_token")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(desc("holders"), "pre_token")
    )
    return (
        _with_piece_counts(ranked.limit(max_common), load_tokenizer)
        .toArrow()
        .combine_chunks()
    )


def _count_common_tokens(
    texts: DataFrame, load_tokenizer: TokenizerLoader, common_pre_tokens: pa.Table
) -> DataFrame:
    """Return each document's ``row`` id, the ``tokens`` count of its common pre-tokens, and its ``rare`` pre-tokens."""
    common_bc = texts.sparkSession.sparkContext.broadcast(common_pre_tokens)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (
            batch,
            pre_tokens,
            rows,
            columns,
            frequencies,
        ) in _count_pre_token_frequencies(batches, load_tokenizer):
            common_pieces = common_bc.value["pieces"].take(
                pc.index_in(pre_tokens, common_bc.value["pre_token"])
            )
            pieces = common_pieces.fill_null(-1).to_numpy()[columns]
            tokens = np.bincount(rows, pieces.clip(0) * frequencies, len(batch)).astype(
                np.int64
            )
            rare_indices = np.flatnonzero(pieces < 0)
            entries = pc.make_struct(
                pre_tokens.take(columns[rare_indices]),
                frequencies[rare_indices],
                field_names=["pre_token", "frequency"],
            )
            rare_lists = pa.ListArray.from_arrays(
                np.searchsorted(rows[rare_indices], np.arange(len(batch) + 1)), entries
            )
            yield batch.drop_columns("text").append_column(
                "tokens", pa.array(tokens)
            ).append_column("rare", rare_lists)

    with_sizes = texts.withColumn("n_bytes", octet_length("text").cast("bigint"))
    added_fields = StructType.fromDDL(
        "tokens bigint, rare array<struct<pre_token: string, frequency: bigint>>"
    )
    scanned = with_sizes.mapInArrow(
        scan, StructType([*with_sizes.drop("text").schema, *added_fields])
    )
    return scanned.withColumn("row", monotonically_increasing_id())


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_common: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, matching the tokenizer's own library.

    The tokenizer is a ``.json`` file from the tokenizers library or a SentencePiece ``.model``. Full texts are counted,
    with no added tokens, truncation or padding; special tokens within a text follow the library's default behaviour.
    Null and empty texts have zero counts. ``doc_id`` is passed through, so rows with null ids and duplicate rows each
    produce an output row. At most ``max_common`` pre-tokens of up to 32 bytes are broadcast; neither this limit nor
    ties among them affect the counts.
    """
    load_tokenizer = make_tokenizer_loader(tokenizer_path)
    texts = select_document_texts(documents)
    with tuned(
        texts.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    ):
        # Materialize so that the row ids stay stable if tasks are retried.
        scanned = materialize(
            _count_common_tokens(
                texts,
                load_tokenizer,
                _collect_common_pre_tokens(texts, load_tokenizer, max_common),
            ),
            "pre-tokens",
        )
    frequencies = scanned.select("row", inline("rare"))
    piece_counts = _with_piece_counts(
        frequencies.select("pre_token").distinct(), load_tokenizer
    )
    rare_counts = lookup_join(frequencies, piece_counts, ["pre_token"]).withColumn(
        "tokens", col("frequency") * col("pieces")
    )
    grouped = union_by_name(
        scanned.drop("rare"), rare_counts.select("row", "tokens")
    ).groupBy("row")
    return grouped.agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_bytes").alias("n_bytes"),
        F.sum("tokens").alias("n_tokens"),
    ).drop("row")
