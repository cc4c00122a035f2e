"""Helpers for operators that process Arrow batches of text on the executors."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# UTF-8 lead bytes of all non-ASCII whitespace characters and of the word boundary marker U+2581.
_TWO_BYTE_SPACE_LEAD_BYTE = 0xC2
_THREE_BYTE_SPACE_LEAD_BYTES = (0xE1, 0xE2, 0xE3)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold at most ``max_bytes`` of a string column, plus one row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)
                # Arrow's pool would otherwise retain the memory used for this slice, on top of NumPy's and Python's.
                pa.default_memory_pool().release_unused()


class BoundedCache(dict):
    """A dict that memoises a function, and evicts all entries on a cache miss once it has reached ``capacity``."""

    def __init__(self, function: Callable, capacity: int = 250_000) -> None:
        super().__init__()
        self.function, self.capacity = function, capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.capacity:
            self.clear()
        value = self[key] = self.function(key)
        return value


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is the concatenation of ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def expand(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists of each text's words in order."""
        gathered = word_lists.take(self.index)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts before each space that follows a visible character, so that words keep their leading whitespace."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, byte_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(byte_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    space_idx = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data[np.maximum(space_idx - lag, 0)] for lag in (1, 2, 3))
    after_visible = (
        (prev1 > ord(" "))
        & (prev2 != _TWO_BYTE_SPACE_LEAD_BYTE)
        & ~np.isin(prev3, _THREE_BYTE_SPACE_LEAD_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[after_visible]] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )
