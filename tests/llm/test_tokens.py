"""Test token counts and SentencePiece ids against the reference tokenizer libraries."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, to_tuples
from threadmill.llm import queries
from threadmill.llm.piece_model import Segmenter, read_model
from threadmill.llm.pre_tokens import make_tokenizer_loader
from threadmill.llm.queries import (
    COUNTING_TOKENIZER,
    SENTENCEPIECE_MODEL,
    tokenizer_path,
)
from threadmill.llm.sentence_pieces import decode_ids, encode_texts
from threadmill.llm.token_counts import count_tokens

TOKENIZERS = [COUNTING_TOKENIZER, "byte_bpe_50k.json", SENTENCEPIECE_MODEL]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "the",
    "in",
    "e",
    "aaaa",
    "'s",
    ".",
    ",",
    "1",
    "é",
    "\u00a0",
    "\u2581",
    "<|endoftext|>",
]
char_strategy = st.text(st.characters(max_codepoint=0x540), max_size=3)
texts_strategy = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | char_strategy | st.text(max_size=2),
        max_size=14,
    ).map("".join),
    min_size=1,
)


@cache
def library_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own_tokenizer(name: str):
    return make_tokenizer_loader(tokenizer_path(name))()


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=150, deadline=None, database=None)
@given(texts_strategy)
def test_counts_per_pre_token_sum_to_text_token_count(name, batch):
    words, pre_tokens = own_tokenizer(name).cut(pa.array(batch))
    counts = [
        sum(own_tokenizer(name).count(text_pre_tokens.values).to_pylist())
        for text_pre_tokens in words.expand(pre_tokens)
    ]
    assert counts == [len(library_encoder(name)(text)) for text in batch]


@pytest.mark.parametrize(
    "name, max_common",
    [(TOKENIZERS[0], 0), (TOKENIZERS[1], 5), (TOKENIZERS[2], 100_000)],
)
def test_edge_case_token_counts_match_library_for_common_and_rare_pre_tokens(
    spark, name, max_common
):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows())),
        tokenizer_path(name),
        max_common,
    )
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(text.encode()), len(library_encoder(name)(text)))
        for doc_id, text in rows
    )


def test_sample_token_counts_match_library(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(library_encoder(COUNTING_TOKENIZER)(text)))
        for doc_id, text in rows
    ]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(
        (*row, row[2] > 2048) for row in counts
    )


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def segmenter(request, tmp_path_factory):
    """Build a segmenter from the supplied BPE model, or from its pieces with random unigram scores."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(
        Path(tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
    )
    rng = random.Random(1)
    if request.param != "bpe":
        model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.randint(8, 100) / 8
    if request.param == "unigram without bytes":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    path = tmp_path_factory.mktemp("model") / "pieces.model"
    path.write_bytes(model.SerializeToString())
    return Segmenter(read_model(str(path)))


@settings(max_examples=200, deadline=None, database=None)
@given(texts_strategy)
def test_segmentation_matches_library_for_words_with_shared_prefixes(segmenter, batch):
    assert segmenter.encode(pa.array(batch)).to_pylist() == segmenter.processor.encode(
        batch
    )


def test_sample_documents_match_library_ids_and_round_trip(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    encode = library_encoder(SENTENCEPIECE_MODEL)
    expected = [
        (doc_id, encode(text), len(encode(text)), text, True) for doc_id, text in rows
    ]
    assert sorted(
        to_tuples(queries.sentencepiece_round_trip(spark, sample_dir))
    ) == sorted(expected)


def test_edge_case_rows_round_trip_except_for_word_boundary_marker(spark):
    model_path = tokenizer_path(SENTENCEPIECE_MODEL)
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, edge_case_rows())), model_path
    )
    actual = ((doc_id, *ids) for doc_id, ids, _ in to_tuples(encoded_df))
    assert to_multiset(actual) == to_multiset(
        (doc_id, *library_encoder(SENTENCEPIECE_MODEL)(text)) for doc_id, text in rows
    )
    decoded_df = decode_ids(with_conflicting_columns(encoded_df), model_path)
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text.replace("\u2581", " ")) for doc_id, text in rows
    )


def test_decodes_null_and_invalid_token_ids(spark):
    ids = [None, [], [None], [-1, 32_000], [1, 258, 2]]
    encoded_df = spark.createDataFrame(enumerate(ids), "doc_id int, ids array<int>")
    expected = ["", "", " \u2047 ", " \u2047  \u2047 ", "\ufffd"]
    assert to_multiset(
        decode_ids(encoded_df, tokenizer_path(SENTENCEPIECE_MODEL))
    ) == to_multiset(enumerate(expected))
