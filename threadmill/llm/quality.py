"""Quality rules with thresholds that adapt to each language and source. Uses only built-in functions.

The first pass aggregates each signal into one KLL quantile sketch per language and source. The second pass joins the
outlier bounds derived from the sketches and checks each document against its group's bounds. Only sketches are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from threadmill.llm.columns import (
    WORD_PATTERN,
    with_positional_names,
    let,
    positional_column,
    unpack,
    sanitize_text,
    words,
)
from threadmill.operators.joins import lookup_join
from threadmill.workspace import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SKETCH_SIZE = 800


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, flagged as an outlier when unusually high or, if ``two_sided``, unusually low.

    ``resolution`` is the smallest meaningful difference. It keeps the bounds from collapsing onto the median in a
    low-variance group, such as one where most documents contain no symbols.
    """

    name: str
    count: str
    per: str
    resolution: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per).cast("float")


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.04),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.07),
)


def _counts(text: Column) -> Column:
    """Return a struct of the counts used to compute the signals."""

    def build_counts(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda all_words: let(
            non_blank_lines, lambda lines: build_counts(all_words, lines)
        ),
    )


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of windows that occur more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        return F.filter(sorted_windows, is_duplicate)["start"]

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return sort_array(let(sort_array(indexed_windows), find_duplicate_starts))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be in ascending order."""
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _window_hashes(all_words: Column, width: int = WINDOW_WORDS) -> Column:
    """Hash the window of ``width`` words at each position by recursively combining the hashes of its two halves."""
    if width == 1:
        return all_words

    def combine_halves(halves: Column) -> Column:
        second_halves = F.slice(halves, width // 2 + 1, size(halves))
        return zip_with(
            halves, second_halves, lambda first, second: xxhash64(first, second)
        )

    return let(_window_hashes(all_words, (width + 1) // 2), combine_halves)


def repeated_words(all_words: Column) -> Column:
    """Count the words in windows that occur more than once. Window strings are built only if a hash repeats."""
    starts = sequence(lit(1), size(all_words) - (WINDOW_WORDS - 1))
    windows = transform(
        starts, lambda start: array_join(F.slice(all_words, start, WINDOW_WORDS), " ")
    )
    all_hashes_distinct = size(array_distinct(_window_hashes(all_words))) == size(
        all_words
    )
    exact_count = let(_repeated_window_starts(windows), _count_covered_words)
    return (
        when((size(all_words) <= WINDOW_WORDS) | all_hashes_distinct, 0)
        .otherwise(exact_count)
        .cast("bigint")
    )


def _group_key(lang: Column, source: Column) -> Column:
    return struct(
        lang.cast("string").alias("lang"), source.cast("string").alias("source")
    )


def _with_text_stats(documents: DataFrame) -> DataFrame:
    """Return ``with_positional_names(documents)`` with each row's ``group`` and counts added."""
    group = _group_key(
        positional_column(documents, "lang"), positional_column(documents, "source")
    )
    text = sanitize_text(positional_column(documents, "text"))
    return with_positional_names(documents).select(
        "*", group.alias("group"), unpack(let(text, _counts))
    )


def build_signal_sketches(
    documents: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Count the ``documents`` with enough words and sketch each signal, per ``group`` of language and source.

    Sketches from several batches can be stored, unioned and passed to ``compute_outlier_bounds`` without rereading text.
    """
    eligible_documents = _with_text_stats(documents).filter(col("n_words") >= MIN_WORDS)
    sketches = (
        kll_sketch_agg_float(signal.value(), _SKETCH_SIZE).alias(signal.name)
        for signal in signals
    )
    return eligible_documents.groupBy("group").agg(
        F.count("*").alias("documents"), *sketches
    )


def _outlier_bounds(signal: QualitySignal, multiplier: float) -> Column:
    q1, median, q3 = (
        kll_sketch_get_quantile_float(signal.name, lit(rank))
        for rank in (0.25, 0.5, 0.75)
    )
    # Low-quality documents skew one side of the distribution, so use the nearer quartile, which they have not shifted.
    margin = multiplier * greatest(
        least(median - q1, q3 - median), lit(signal.resolution)
    )
    low = median - margin if signal.two_sided else lit(0.0)
    return struct(low.alias("low"), (median + margin).alias("high"))


def compute_outlier_bounds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    multiplier: float = 8.0,
    min_documents: int = 30,
) -> DataFrame:
    """Compute ``low`` and ``high`` bounds per ``group`` and signal: the median +/- ``multiplier`` quartile distances.

    Groups with fewer than ``min_documents`` fall back to the merged sketches of their language, then of the corpus.
    """
    null = lit(None)
    scopes = array(
        col("group"), _group_key(col("group.lang"), null), _group_key(null, null)
    )
    scoped = sketches.select("*", posexplode(scopes).alias("breadth", "scope"))
    merged = scoped.groupBy("breadth", "scope").agg(
        F.sum("documents").alias("documents"),
        *(
            kll_merge_agg_float(signal.name, _SKETCH_SIZE).alias(signal.name)
            for signal in signals
        ),
    )
    limits = struct(
        *(_outlier_bounds(signal, multiplier).alias(signal.name) for signal in signals)
    )
    eligible_scopes = merged.filter(
        (col("documents") >= min_documents) | (col("breadth") == 2)
    )
    candidates = lookup_join(
        scoped.select("group", "breadth", "scope"),
        eligible_scopes.select("breadth", "scope", limits.alias("limits")),
        ["breadth", "scope"],
    )
    return candidates.groupBy("group").agg(min_by("limits", "breadth").alias("limits"))


def _with_quality_flags(
    documents: DataFrame, signals: Sequence[QualitySignal], limits: DataFrame | None
) -> DataFrame:
    if limits is None:
        limits = compute_outlier_bounds(
            materialize(build_signal_sketches(documents, signals), "quality-sketches"),
            signals,
        )
    # Materialize the bounds so Spark knows their size and can choose between a broadcast and a skew-aware shuffle.
    rows = lookup_join(
        _with_text_stats(documents),
        materialize(limits, "quality-fences"),
        ["group"],
        "left",
    )
    repeated_word_count = let(
        words(sanitize_text(positional_column(documents, "text"))), repeated_words
    )
    rows = rows.select("*", unpack(struct(repeated_word_count.alias("n_repeat_words"))))

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = col("limits")[signal.name]
        return when(~signal.value().between(bounds["low"], bounds["high"]), signal.name)

    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return rows.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
            "unusual": array_compact(array(*map(flag_outlier, signals))),
        }
    ).withColumn("kept", ~col("base_failed") & (size("unusual") == 0))


def assess_quality(
    documents: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    limits: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the ``unusual`` signal names for every row.

    Texts with too few words (including null and empty texts) or too many repeated words fail in every group. Other
    texts are kept unless a signal falls outside the inclusive bounds for their ``lang`` and ``source``. Null is treated
    as a regular language or source. The id is only passed through, so null ids and duplicate rows each produce a result.

    ``limits`` is the output of ``compute_outlier_bounds`` on earlier data; if omitted, it is computed from
    ``documents``. Groups missing from it are checked against the fixed rules only. Sketches are randomized, so in groups
    of more than 800 documents a bound can vary by a fraction of a percentile between runs.
    """
    doc_id = positional_column(documents, "doc_id").alias("doc_id")
    return _with_quality_flags(documents, signals, limits).select(
        doc_id, *COUNT_COLUMNS, "base_failed", "kept", "unusual"
    )


def drop_low_quality(
    documents: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    limits: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    passing_rows = _with_quality_flags(documents, signals, limits).filter("kept")
    return passing_rows.select(with_positional_names(documents).columns).toDF(
        *documents.columns
    )
