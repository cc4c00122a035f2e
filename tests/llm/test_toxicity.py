"""Tests for text deobfuscation and toxicity scores on held-out rows. The insults and obfuscations are synthetic."""

import cProfile
import itertools
import pstats
import random
import re
import zlib

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, to_tuples
from threadmill.llm import deobfuscation, queries
from threadmill.llm.toxicity import restore_texts, score_toxicity

PLAIN_TEXT = "you are a stupid idiot and a worthless loser but this is a good book about the moon"
OBFUSCATION_CASES = {
    "You 1d10t!": "you idiot",
    "s t u p i d": "stupid",
    "a l o s e r": "a loser",
    "l.o.s.e.r, id-iot": "loser idiot",
    "stuuuuupid gooooood iiddiioott": "stupid good idiot",
    "w0rthl3$$ $tup!d id*ot": "worthless stupid idiot",
    "5 t u p 1 d   i d i 0 0 0 t": "stupid idiot",
    "ＩＤＩＯＴ lo\u200bser": "idiot loser",
    "You id iot, stu pid and wor thl ess": "you idiot stupid and worthless",
    "a stuupid idioot": "a stupid idiot",
    "1d 10t": "idiot",
    "yo* ar* a loser!": "you are a loser",
    "This is a GOOD book, about 1969... the moon.": "this is a good book about the moon",
    "": "",
}


@pytest.fixture(scope="module")
def restorer(spark):
    return deobfuscation.Deobfuscator(
        deobfuscation.count_character_ngrams(documents(spark, [(1, PLAIN_TEXT)] * 200))
    )


@pytest.mark.parametrize("written, meant", OBFUSCATION_CASES.items())
def test_restores_obfuscated_words_and_preserves_plain_words(restorer, written, meant):
    assert restorer.restore(written) == meant


@pytest.mark.parametrize("written", ["1d10t", "b00k5", "a_b_0_u_7", "th!$!$", "m0oo1"])
def test_decode_matches_brute_force_best_path(restorer, written):
    def path_to_words(path) -> list[str]:
        return "".join(character for character, _ in path).split()

    def score_path(path) -> float:
        word_ends = (
            (f" {word} ", end)
            for word in path_to_words(path)
            for end in range(2, len(word) + 3)
        )
        ngrams = (word[:end][-deobfuscation.NGRAM_ORDER :] for word, end in word_ends)
        return sum(channel_score for _, channel_score in path) + sum(
            restorer._log_probability[ngram] for ngram in ngrams
        )

    assert restorer.decode(written).split() == path_to_words(
        max(itertools.product(*restorer.lattice(written)), key=score_path)
    )


def test_large_plain_vocabulary_avoids_per_word_python_calls(spark):
    plain_text = random_text(random.Random(2), 20_000, syllables=5)
    ngram_counts = deobfuscation.count_character_ngrams(
        documents(spark, [(1, plain_text)] + [(2, PLAIN_TEXT)] * 200)
    )
    restorer = deobfuscation.Deobfuscator(ngram_counts)
    profiler = cProfile.Profile()
    assert restorer.restore(PLAIN_TEXT) == PLAIN_TEXT

    assert (
        profiler.runcall(restorer.restore, f"{plain_text} you id iot")
        == f"{plain_text} you idiot"
    )
    assert pstats.Stats(profiler).total_calls < len(set(plain_text.split())) / 4


def test_obfuscation_detection_matches_per_word_regex_for_all_short_words():
    obfuscation_pattern = re.compile(
        r"[\W\d_][^\W\d_]|[^\W\d_][\d$@€+!|*(]|([^\W\d_])\1(?:\1|(.)\2)"
    )
    words = [
        "".join(word)
        for length in range(5)
        for word in itertools.product("aé²1٣€!._\0", repeat=length)
    ]
    letters, is_obfuscated = deobfuscation._detect_obfuscation(words)
    assert letters == [re.sub(r"[\W\d_]", "", word) for word in words]
    assert is_obfuscated.tolist() == [
        bool(obfuscation_pattern.search(word)) for word in words
    ]


def test_texts_in_a_batch_are_restored_independently(restorer):
    texts = ["you id", "iot", "", "stu", "...", "pid book", *OBFUSCATION_CASES]
    batches = [pa.array(batch, pa.string()) for batch in (texts, [], texts[::-1])]
    restored = pa.chunked_array(restorer.restore_batches(batches)).to_pylist()
    assert restored == [restorer.restore(text) for text in texts + texts[::-1]]


def test_doc_ids_are_preserved_across_batch_slices(spark):
    padding = " ".join([PLAIN_TEXT] * 8_000)
    docs_df = documents(
        spark,
        [
            (doc_id, f"{padding} {text}")
            for doc_id, text in enumerate(OBFUSCATION_CASES)
        ],
    ).coalesce(1)
    suffixes = {
        doc_id: text.removeprefix(padding).strip()
        for doc_id, text in to_tuples(restore_texts(docs_df))
    }
    assert suffixes == dict(enumerate(OBFUSCATION_CASES.values()))


def test_restore_texts_trains_on_the_input_corpus(spark):
    restored_df = restore_texts(
        documents(spark, [(0, PLAIN_TEXT)] * 200 + [(1, "1 d 1 0 t"), (2, None)])
    )
    assert to_multiset(restored_df.filter("doc_id > 0")) == to_multiset(
        [(1, "idiot"), (2, "")]
    )


def test_restores_split_words_and_doubled_letters_seen_in_training(spark):
    restored_df = restore_texts(
        documents(
            spark, [(0, PLAIN_TEXT)] * 200 + [(1, "you id iot"), (2, "a stuupid book")]
        )
    )
    assert to_multiset(restored_df.filter("doc_id > 0")) == to_multiset(
        [(1, "you idiot"), (2, "a stupid book")]
    )


def test_flags_obfuscated_insults_but_not_edge_case_rows(spark):
    rng = random.Random(1)
    suffixes = ["stupid", "idiot", "book", "moon", "good"]
    examples = [
        (100 + i, f"{random_text(rng, 30)} {suffixes[i % 5]}") for i in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 < 2)) for doc_id, _ in examples] + [
        (100, 0),
        (102, None),
        (None, 1),
    ]
    obfuscated = [
        (-1, "you 1d10t"),
        (-2, "S T U P I D"),
        (-3, f"{random_text(rng, 50_000)} stuuup!d"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, examples + obfuscated + edge_case_rows())
    )

    scores = to_tuples(
        score_toxicity(
            docs_df,
            create_df(spark, "doc_id bigint, toxic int", labels),
            max_examples=250,
        )
    )

    expected = (
        labels[:300]
        + [(doc_id, 1) for doc_id, _ in obfuscated]
        + [(doc_id, 0) for doc_id, _ in edge_case_rows()]
    )
    assert to_multiset(
        (doc_id, int(score >= 0.3)) for doc_id, score in scores
    ) == to_multiset(expected)
    assert all(0 < score < 1 for _, score in scores)


@pytest.mark.parametrize(
    "labels, expected", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    scores_df = score_toxicity(
        documents(spark, [(1, "a"), (2, None)]),
        create_df(spark, "doc_id bigint, toxic int", labels),
    )
    assert [score >= 0.3 for _, score in to_tuples(scores_df)] == [expected] * 2


def test_held_out_sample_meets_false_positive_and_recall_thresholds(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = to_tuples(queries.toxicity_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in rows
    )
    confusion_matrix = to_multiset(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out
    )
    assert (
        confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
        and confusion_matrix[1, 1] >= 1.5 * confusion_matrix[1, 0]
    )
