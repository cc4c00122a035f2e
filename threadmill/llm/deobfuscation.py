"""Deobfuscate text that uses leetspeak, inserted spacing or repeated letters, with a noisy-channel model.

The channel model maps each observed character to its candidates: itself, a letter it resembles, or a deletion. Viterbi
decoding then finds the most likely path through the candidate lattice under the channel model and a character language
model of the corpus. A low-probability word may be a fragment, so it is decoded together with its neighbours. Words that
are likely and show no sign of obfuscation are read literally and skip decoding. Most words take this fast path, so they
are detected with vectorized operations over the distinct words of a batch of texts.
"""

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.batches import BoundedCache, slice_batches

NGRAM_ORDER = 5
# N-grams are hashed into a prime number of buckets, which fixes the model size for any corpus without pruning.
NUM_HASH_BUCKETS = 2_097_143
_HASH_MULTIPLIER = 696_931
_BACKOFF_WEIGHT = 5.0
_ALPHABET_SIZE = 100
_BEAM_THRESHOLD = 12.0
# A word is unlikely if any character, or the word boundary, has at most this relative frequency given its context.
_UNLIKELY_FRACTION = 0.001

# Leetspeak substitutions: maps each digit or symbol to the letters it can replace.
_HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "*": "aeiou",
}
# Channel log probabilities that a character is a homoglyph for a letter, a homoglyph meant literally, a repeat of the
# previous character, or an inserted separator.
_LOG_LOOK_ALIKE, _LOG_LITERAL, _LOG_REPEAT, _LOG_SPACER = map(
    math.log, (0.3, 0.2, 0.1, 0.2)
)
# Log probability that an ordinary space was inserted inside a word.
_SPLIT_LOG_PROB = math.log(0.01)

_INVISIBLE_CHARS = re.compile(r"[\u00ad\u200b-\u200d\u2060\ufeff]")
_SPACED_LETTERS = re.compile(r" [^ ] [^ ](?: [^ ](?![^\W_]))+")
_REPEATED_CHARS = re.compile(r"(.)\1{3,}")
_SPACE_CODE_POINT = ord(" ")


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_HASH_BUCKETS)
    for batch in slice_batches(batches, "text"):
        tokens, frequencies = (
            pc.ascii_split_whitespace(batch["text"]).flatten().value_counts().flatten()
        )
        words = pc.utf8_lower(pc.utf8_trim(tokens, ".,;:?!\"'()"))
        is_alpha = pc.utf8_is_alpha(words)
        words = words.filter(is_alpha)
        frequencies = frequencies.filter(is_alpha).to_numpy()
        joined_words = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
        codes = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        weights = np.r_[
            0, np.repeat(frequencies, pc.utf8_length(words).to_numpy() + 1)
        ].astype(float)
        buckets = np.zeros_like(codes)
        counts[0] += weights.sum()
        for length in range(1, NGRAM_ORDER + 1):
            if length > 2:
                weights *= np.roll(codes, length - 2) != ord(" ")
            buckets = (
                np.roll(buckets, 1) * _HASH_MULTIPLIER + codes
            ) % NUM_HASH_BUCKETS
            np.add.at(counts, buckets, weights)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_buckets, "count": counts[nonzero_buckets]})


def count_character_ngrams(texts: DataFrame) -> np.ndarray:
    """Return hashed character n-gram counts for the alphabetic words in ``text``, padding each word with spaces."""
    partial_counts = texts.select("text").mapInArrow(
        _count_batch_ngrams, "cell bigint, count double"
    )
    bucket_totals = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(NUM_HASH_BUCKETS, np.float32)
    counts[bucket_totals["cell"].to_numpy()] = bucket_totals["count"].to_numpy()
    return counts


def _normalize_text(text: str) -> str:
    """Normalize Unicode, lowercase the text and collapse whitespace to single spaces."""
    if not text.isascii():
        text = _INVISIBLE_CHARS.sub("", unicodedata.normalize("NFKC", text))
    padded = f" {' '.join(text.lower().split())}"
    # Join spaced-out letters into one token with underscores, each of which can be decoded as a space or deleted.
    return _SPACED_LETTERS.sub(
        lambda match: " " + match[0][1:].replace(" ", "_"), padded
    )[1:]


def _to_code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the space-terminated words and the start offset of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return (
        np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), np.uint32),
        np.cumsum(lengths) - lengths,
    )


def _detect_obfuscation(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Return the words with non-letters removed, and a mask of the words that look obfuscated.

    A word is flagged if it has a letter after a non-letter, a digit or homoglyph after a letter, a tripled letter, or
    a doubled letter followed by another doubled character.
    """
    codes, starts = _to_code_points(words)
    is_space = codes == _SPACE_CODE_POINT
    is_digit = np.strings.isdecimal(codes.view("U1"))
    is_letter = np.strings.isalnum(codes.view("U1")) & ~is_digit
    is_homoglyph = is_digit | np.isin(codes, list(map(ord, _HOMOGLYPHS)))
    is_doubled = (codes == np.roll(codes, -1)) & ~is_space
    is_suspicious = is_letter & (
        np.roll(~is_letter & ~is_space, 1)
        | np.roll(is_homoglyph, -1)
        | (is_doubled & (np.roll(is_doubled, -1) | np.roll(is_doubled, -2)))
    )
    stripped_words = (
        codes[is_letter | is_space].tobytes().decode("utf-32-le").split(" ")[:-1]
    )
    return stripped_words, np.logical_or.reduceat(is_suspicious, starts)


def _find_unlikely_spans(
    is_unlikely: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of unlikely words and their same-text neighbours, and the span offsets into those indices."""
    joins_previous = np.r_[False, is_unlikely] | np.r_[is_unlikely, False]
    joins_previous[offsets] = False
    word_indices = np.flatnonzero(
        is_unlikely | joins_previous[:-1] | joins_previous[1:]
    )
    return word_indices, np.flatnonzero(~joins_previous[word_indices])


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")


def _channel_candidates(pair: str) -> list[tuple[str, float]]:
    """Return (candidate, log probability) tuples for the second character of ``pair``, given the first."""
    prev_char, char = pair
    candidates = [
        (char if char.isalpha() else " ", _LOG_LITERAL * (char in _HOMOGLYPHS))
    ]
    candidates += [(letter, _LOG_LOOK_ALIKE) for letter in _HOMOGLYPHS.get(char, "")]
    if not char.isalnum():
        candidates.append(("", _SPLIT_LOG_PROB if char == " " else _LOG_SPACER))
    elif {char, *_HOMOGLYPHS.get(char, "")} & {
        prev_char,
        *_HOMOGLYPHS.get(prev_char, ""),
    }:
        candidates.append(("", _LOG_REPEAT))
    return candidates


class Deobfuscator:
    """Deobfuscates texts within a single task, caching the decoded form of each distinct word."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts
        self._log_probability = BoundedCache(
            lambda ngram: math.log(self._probability(ngram))
        )
        self._channel = BoundedCache(_channel_candidates)
        self._decoded_words = BoundedCache(self._decode_shortened)

    def _probability(self, ngram: str) -> float:
        """Return the probability of the last character given its context, interpolated with lower-order n-grams."""
        backoff_prob = (
            math.exp(self._log_probability[ngram[1:]])
            if len(ngram) > 1
            else 1 / _ALPHABET_SIZE
        )
        context_bucket = bucket = 0
        for char in ngram:
            context_bucket = bucket
            bucket = (bucket * _HASH_MULTIPLIER + ord(char)) % NUM_HASH_BUCKETS
        total = self._counts.item(context_bucket)
        return (
            min(self._counts.item(bucket), total) + _BACKOFF_WEIGHT * backoff_prob
        ) / (total + _BACKOFF_WEIGHT)

    def lattice(self, observed: str) -> Iterator[list[tuple[str, float]]]:
        """Yield each character's candidates and channel log probabilities, then a space to terminate the word."""
        prev_char = " "
        for char in observed:
            yield self._channel[prev_char + char]
            prev_char = char if char.isalnum() or char in _HOMOGLYPHS else prev_char
        yield [(" ", 0.0)]

    def decode(self, observed: str) -> str:
        """Return the Viterbi decoding. A state is the current word's suffix; a path is a linked list of characters."""
        beam: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
        best_score = 0.0
        for candidates in self.lattice(observed):
            min_score = best_score - _BEAM_THRESHOLD
            best_score = -math.inf
            next_beam: dict[str, tuple[float, tuple]] = {}
            for state, (score, path) in beam.items():
                if score < min_score:
                    continue
                for char, log_channel in candidates:
                    if not char or char == state == " ":
                        next_state = state
                        next_score = score + log_channel
                        next_path = path
                    else:
                        ngram = state + char
                        next_state = " " if char == " " else ngram[1 - NGRAM_ORDER :]
                        next_score = score + log_channel + self._log_probability[ngram]
                        next_path = (char, path)
                    if (
                        next_state not in next_beam
                        or next_score > next_beam[next_state][0]
                    ):
                        next_beam[next_state] = next_score, next_path
                        best_score = (
                            next_score if next_score > best_score else best_score
                        )
            beam = next_beam
        chars, path = [], beam[" "][1]
        while path:
            char, path = path
            chars.append(char)
        return "".join(reversed(chars)).strip()

    def _decode_shortened(self, observed: str) -> str:
        return self.decode(_REPEATED_CHARS.sub(r"\1\1\1", observed))

    def _are_unlikely(self, decodings: list[str]) -> np.ndarray:
        """Flag the decodings that contain an unlikely word. N-gram contexts stop at the space before each word."""
        codes, starts = _to_code_points(decodings)
        is_word_start = np.roll(codes, 1) == _SPACE_CODE_POINT
        buckets = codes.astype(np.int64)
        for _ in range(NGRAM_ORDER - 1):
            contexts = np.where(is_word_start, _SPACE_CODE_POINT, np.roll(buckets, 1))
            buckets = (contexts * _HASH_MULTIPLIER + codes) % NUM_HASH_BUCKETS
        # Leave-one-out: the counts include obfuscated words too, so subtract the occurrence being scored.
        is_rare = self._counts[buckets].astype(
            float
        ) - 1 <= _UNLIKELY_FRACTION * self._counts[contexts].astype(float)
        is_empty = is_word_start & (codes == _SPACE_CODE_POINT)
        return np.logical_or.reduceat(is_rare & ~is_empty, starts)

    def _read_alone(self, words: list[str]) -> list[str]:
        """Decode each word independently of its neighbours."""
        decodings, is_obfuscated = _detect_obfuscation(words)
        for index in np.flatnonzero(is_obfuscated).tolist():
            decodings[index] = self._decoded_words[words[index]]
        return decodings

    def _restore_together(self, texts: list[str]) -> pa.Array:
        """Deobfuscate a batch of texts, decoding unlikely words jointly with their neighbours as spans."""
        tokenized = pc.split_pattern(
            pa.array(map(_normalize_text, texts), pa.string()), " "
        )
        words = tokenized.flatten()
        offsets = tokenized.offsets.to_numpy()
        encoded_words = words.dictionary_encode()
        decoding_ids = encoded_words.indices.to_numpy().copy()
        decodings = self._read_alone(
            encoded_words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )

        word_indices, span_starts = _find_unlikely_spans(
            self._are_unlikely(decodings)[decoding_ids], offsets
        )
        spans = _join_words(
            words.take(word_indices), np.r_[span_starts, len(word_indices)]
        ).dictionary_encode()
        # Map the first word of each span to the whole decoded span, and the remaining words to an empty string.
        decoding_ids[word_indices] = len(decodings)
        decoding_ids[word_indices[span_starts]] = (
            len(decodings) + 1 + spans.indices.to_numpy()
        )
        decodings += ["", *map(self._decode_shortened, spans.dictionary.to_pylist())]

        all_decodings = pa.array(decodings, pa.string())
        non_empty = np.flatnonzero(
            pc.binary_length(all_decodings).to_numpy()[decoding_ids]
        )
        return _join_words(
            all_decodings.take(decoding_ids[non_empty]),
            np.searchsorted(non_empty, offsets),
        )

    def restore(self, text: str) -> str:
        """Return the deobfuscated text as lowercase words separated by single spaces, without punctuation."""
        return self._restore_together([text])[0].as_py()

    def restore_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield the result of ``restore`` for every text, in input order, in batches of bounded size."""
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in batches), "text"
        ):
            yield self._restore_together(batch["text"].to_pylist())
