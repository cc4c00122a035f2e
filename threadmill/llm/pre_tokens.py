"""Tokenizer adapters with two stages: split text into pre-tokens, then count the tokens in each pre-token."""

import re
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadmill.llm.batches import DictionaryEncodedWords, split_words
from threadmill.llm.piece_model import Segmenter, read_model

_PROBE_TEXT = " It's  a probe,\n of 1234 spaced words . "
# A plain word is a space followed by Latin, Greek or Cyrillic letters and an optional period or comma.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PLAIN_WORD_PROBES = [" a", " camelCase,", " UPPERCASE.", " ΟΔΟΣ", " " + "long" * 100]


class JsonTokenizer:
    """Adapter for a ``tokenizers`` JSON file that applies its normalizer and pre-tokenizer to each distinct word.

    Most words are plain, and calling the library for each would dominate the runtime. A fast path instead builds a
    per-character translation table once and translates plain words in bulk. It is enabled only if it matches the
    library's output on a few probe words.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        added_token_patterns = sorted(
            map(re.escape, self._added), key=len, reverse=True
        )
        self._around_added = re.compile(f"({'|'.join(added_token_patterns) or '(?!)'})")
        self._spelling = self._plain_spelling() if self._pre_tokenizer else {}
        if self._spelling and self._cut_plain(_PLAIN_WORD_PROBES).to_pylist() != list(
            map(self._cut_word, _PLAIN_WORD_PROBES)
        ):
            self._spelling = {}

    def _cut_word(self, word: str) -> list[str]:
        pre_tokens = []
        for part in self._around_added.split(word):
            if part in self._added:
                pre_tokens.append(part)
            elif part:
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(
                        self._normalize(part)
                    )
                ]
        return pre_tokens

    def _plain_spelling(self) -> dict[int, str]:
        """Build the translation table for plain words, which puts LF before each word and a tab between pre-tokens."""
        letter_probes = [(letter, self._cut_word(f"a{letter}a")) for letter in _LETTERS]
        char_map = {
            letter: pre_tokens[0][1:-1]
            for letter, pre_tokens in letter_probes
            if len(pre_tokens) == 1 and pre_tokens[0][1:-1]
        }
        return str.maketrans(
            char_map
            | {" ": "\n" + self._cut_word(" a")[0][:-1], ".": "\t.", ",": "\t,"}
        )

    def _cut_plain(self, words: Iterable[str]) -> pa.ListArray:
        translated = pc.split_pattern(
            pa.array(["".join(words).translate(self._spelling)]), "\n"
        )
        return pc.split_pattern(translated.values[1:], "\t")

    def cut(self, texts: pa.Array) -> tuple[DictionaryEncodedWords, pa.ListArray]:
        """Return the dictionary-encoded words of the texts and the pre-tokens of each distinct word."""
        words = split_words(texts)
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        is_plain = pc.match_substring_regex(
            words.distinct, f"^ [{letters}]+[.,]?$" if letters else "^$"
        )
        other_pre_tokens = list(
            map(self._cut_word, words.distinct.filter(pc.invert(is_plain)).to_pylist())
        )
        plain_pre_tokens = self._cut_plain(
            words.distinct.filter(is_plain).to_numpy(zero_copy_only=False)
        )
        concat_order = pc.sort_indices(is_plain).to_numpy()
        return words, pa.concat_arrays(
            [pa.array(other_pre_tokens, plain_pre_tokens.type), plain_pre_tokens]
        ).take(np.argsort(concat_order))

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        tokenize = self._tokenizer.model.tokenize
        counts = [
            1 if text in self._added else len(tokenize(text))
            for text in pre_tokens.to_pylist()
        ]
        return pa.array(counts, pa.int32())

    def works_word_by_word(self) -> bool:
        """Check whether each word is tokenized independently of the surrounding words."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not self._pre_tokenizer or any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content
            for t in added_tokens
        ):
            return False
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        words, pre_tokens = self.cut(pa.array([_PROBE_TEXT]))
        token_count = sum(self.count(words.expand(pre_tokens).values).to_pylist())
        return token_count == len(
            self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        )


class SentencePieceTokenizer:
    """Adapter for a SentencePiece ``.model`` file, in which each normalized word is one pre-token."""

    def __init__(self, model: bytes) -> None:
        self._segmenter = Segmenter(model)

    def cut(self, texts: pa.Array) -> tuple[DictionaryEncodedWords, pa.ListArray]:
        words = split_words(self._segmenter.marked(texts))
        return words, pa.ListArray.from_arrays(
            range(len(words.distinct) + 1), words.distinct.cast(pa.string())
        )

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        return pc.list_value_length(self._segmenter.segment(pre_tokens))


TokenizerLoader = Callable[[], JsonTokenizer | SentencePieceTokenizer]


def make_tokenizer_loader(path: str) -> TokenizerLoader:
    """Read a tokenizer file on the driver and return a function that builds the tokenizer in a task."""
    if path.endswith(".model"):
        return partial(SentencePieceTokenizer, read_model(path))
    if not path.endswith(".json"):
        raise ValueError(f"{path} is neither a .json nor a .model file.")
    with open(path, encoding="utf-8") as file:
        loader = partial(JsonTokenizer, file.read())
    if not loader().works_word_by_word():
        raise ValueError(f"The tokens of {path} cannot be counted word by word.")
    return loader
