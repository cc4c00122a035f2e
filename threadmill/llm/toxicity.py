"""Toxicity scoring that is robust to obfuscated spelling.

Each text is first deobfuscated with a character n-gram model of the whole corpus. The score comes from a logistic
regression on cues: subwords that occur in labelled toxic texts far more often than expected by chance. Inflected forms
share the cue of their stem. A cue's feature value counts its distinct word forms in the text, not its occurrences, so
a single insult has the same weight in a long text as in a short one.
"""

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    regexp_extract_all,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from threadmill.llm.columns import select_document_texts, select_exact
from threadmill.llm.deobfuscation import Deobfuscator, count_character_ngrams
from threadmill.operators.tasks import repartition_small_scan
from threadmill.workspace import materialize

# A cue is either a word prefix, including the leading space, or a character n-gram. These are their lengths.
_BEGINNING_LENGTHS = range(4, 15)
_INNER_LENGTH = 5
# Minimum log-likelihood ratio against the null hypothesis that a cue is independent of the label.
_MIN_EVIDENCE = 8.0
# Clean texts' share of a cue's occurrences may be at most this fraction of their baseline share.
_MAX_CLEAN_RATIO = 0.25
_MAX_WORD_FORMS = 4
_L2_PENALTY = 0.5
_EXAMPLES_PER_TASK = 20_000


def _restore_text_column(texts: Column, char_model: Broadcast) -> Column:
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return Deobfuscator(char_model.value).restore_batches(batches)

    return arrow_udf(restore, "string")(texts)


def _find_cues(text: str, automaton: ahocorasick.Automaton) -> list[str]:
    """Return each matched cue once per distinct word continuation, up to ``_MAX_WORD_FORMS`` times."""
    padded = f" {text} "
    forms = {
        (cue, padded[end : end + 8].partition(" ")[0])
        for end, cue in automaton.iter(padded)
    }
    return [
        cue
        for cue, count in Counter(cue for cue, _ in forms).items()
        for _ in range(min(count, _MAX_WORD_FORMS))
    ]


def _extract_cues(
    texts: Column, cues: list[str], char_model: Broadcast | None
) -> Column:
    """Return the cues in each text, deobfuscating it first if ``char_model`` is given."""

    def match_cues(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for cue in cues:
            automaton.add_word(cue, cue)
        automaton.make_automaton()
        for batch in (
            Deobfuscator(char_model.value).restore_batches(batches)
            if char_model
            else batches
        ):
            yield pa.array(
                [_find_cues(text.as_py(), automaton) for text in batch],
                pa.list_(pa.string()),
            )

    return arrow_udf(match_cues, "array<string>")(texts)


def _extract_subwords(word: Column) -> Column:
    padded = concat(lit(" "), word, lit(" "))
    prefixes = array(*(left(padded, lit(length)) for length in _BEGINNING_LENGTHS))
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{_INNER_LENGTH}}}))."))
    return array_distinct(concat(prefixes, ngrams))


def _select_top_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Return the subwords with the highest log-likelihood ratio among those found in at least two toxic texts.

    A text counts once per distinct word containing the subword. This lets a stem stand out even with few examples,
    while a word repeated many times in a single text does not.
    """
    toxic_text_hash = when(col("toxic"), xxhash64("text")).alias("toxic_text")
    text_words = examples.select(toxic_text_hash, "text").withColumn(
        "word", explode(array_distinct(split("text", " ")))
    )
    aggregates = (
        F.count("*"),
        F.count("toxic_text"),
        F.min("toxic_text"),
        F.max("toxic_text"),
    )
    word_stats = materialize(
        text_words.groupBy("word")
        .agg(*aggregates)
        .toDF("word", "uses", "toxic", "one", "other"),
        "toxic-words",
    )
    total_count, toxic_count = word_stats.agg(F.sum("uses"), F.sum("toxic")).first()
    if not toxic_count or toxic_count == total_count:
        return []

    by_cue = (
        repartition_small_scan(word_stats)
        .withColumn("cue", explode(_extract_subwords(col("word"))))
        .groupBy("cue")
    )
    cue_stats = by_cue.agg(
        F.sum("uses"), F.sum("toxic") / F.sum("uses"), F.min("one") != F.max("other")
    )
    toxic_rate = col("share")
    base_rate = toxic_count / total_count
    clean_term = zeroifnull((1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)))
    llr = col("uses") * (toxic_rate * log(toxic_rate / base_rate) + clean_term)
    is_predictive = (
        col("in_two_texts")
        & (toxic_rate >= 1 - (1 - base_rate) * _MAX_CLEAN_RATIO)
        & (llr >= _MIN_EVIDENCE)
    )
    candidates = cue_stats.toDF("cue", "uses", "share", "in_two_texts").filter(
        is_predictive
    )
    return [
        row.cue
        for row in candidates.orderBy(llr.desc(), "cue").select("cue").take(max_cues)
    ]


def _build_training_examples(
    texts: DataFrame, labels: DataFrame, char_model: Broadcast, max_examples: int
) -> DataFrame:
    """Return distinct restored texts with labels. Duplicates would make every word of a toxic text look like a cue."""
    labels_by_doc = select_exact(labels, "doc_id", "toxic").dropna().groupBy("doc_id")
    labelled = labels_by_doc.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    sample = broadcast(labelled.orderBy(xxhash64("doc_id")).limit(max_examples))
    return (
        texts.join(sample, "doc_id")
        .select(_restore_text_column(col("text"), char_model).alias("text"), "toxic")
        .distinct()
    )


def restore_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the deobfuscated ``text`` that ``score_toxicity`` uses for each row."""
    texts = select_document_texts(documents)
    char_model = texts.sparkSession.sparkContext.broadcast(
        count_character_ngrams(texts)
    )
    return texts.withColumn("text", _restore_text_column(col("text"), char_model))


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_cues: int = 5_000,
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row: the probability, from 0 to 1, that its full text is toxic.

    ``labels`` has ``doc_id`` and ``toxic``. Label rows with a null are ignored, and an id with conflicting labels is
    toxic. The classifier is trained on at most ``max_examples`` labelled ids, sampled by hash, and uses at most
    ``max_cues`` cues, with ties broken alphabetically. The character model is built from all documents. Scores depend
    only on the text, so rows with null ids and duplicate rows are each scored. A text without cues, such as a null or
    empty one, gets the baseline score learned from such examples. If no cues are selected, every text gets the
    smoothed fraction of toxic examples.
    """
    texts = select_document_texts(documents)
    char_model = texts.sparkSession.sparkContext.broadcast(
        count_character_ngrams(texts)
    )
    examples = materialize(
        _build_training_examples(texts, labels, char_model, max_examples),
        "toxicity-examples",
    )
    example_count, toxic_count = examples.agg(F.count("*"), count_if("toxic")).first()
    if not (cues := _select_top_cues(examples, max_cues)):
        return texts.select(
            "doc_id", lit((toxic_count + 0.1) / (example_count + 1)).alias("score")
        )

    vectorizer = CountVectorizerModel.from_vocabulary(cues, "cues", "features")
    training = examples.select(
        _extract_cues(col("text"), cues, None).alias("cues"),
        col("toxic").cast("double"),
    )
    training = materialize(training, "toxicity-cues").coalesce(
        example_count // _EXAMPLES_PER_TASK + 1
    )
    regression = LogisticRegression(
        labelCol="toxic",
        regParam=_L2_PENALTY / example_count,
        standardization=False,
        tol=1e-5,
    )
    classifier = regression.fit(vectorizer.transform(training))

    document_cues = texts.select(
        "doc_id", _extract_cues(col("text"), cues, char_model).alias("cues")
    )
    scored = classifier.transform(vectorizer.transform(document_cues))
    return scored.select(
        "doc_id", vector_to_array(col("probability"))[1].alias("score")
    )
