"""Segment normalized words with a SentencePiece model, using a Viterbi pass that reuses work across common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The lattice holds one cell per character of the
current word; for the next word, it is truncated to the common prefix and only the suffix is computed.

In a unigram model, the best path has the highest sum of piece scores. In a BPE model, scores are merge ranks, so
summing them would not give its segmentation. However, a sequence of pieces is the BPE output if and only if every
adjacent pair is unchanged when encoded in isolation. BPE therefore uses the same pass with transitions that are either
valid or invalid, which leaves exactly one path at every position.
"""

from array import array
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from threadmill.llm.batches import BoundedCache, split_words

WORD_MARKER = "▁"
# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10
_NEG_INF = float("-inf")
# (last piece of the best path to a character, score of that path, longest suffix that is a prefix of some piece)
_LatticeCell = tuple[str, float, str]


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by probing n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class Segmenter:
    """SentencePiece encoder for use within one task. Pieces and words use a space in place of the word marker."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(processor.get_piece_size()))
        special_flags = zip(
            processor.is_control(piece_ids),
            processor.is_byte(piece_ids),
            processor.is_unknown(piece_ids),
        )
        regular_ids = [
            piece_id
            for piece_id, flags in zip(piece_ids, special_flags)
            if not any(flags)
        ]
        pieces = [
            piece.replace(WORD_MARKER, " ")
            for piece in processor.id_to_piece(regular_ids)
        ]
        self._ids = dict(zip(pieces, regular_ids))
        self._scores = dict(zip(pieces, processor.get_score(regular_ids)))
        self._beginnings = {
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        }
        self._byte_ids = list(
            filter(
                processor.is_byte, (processor[f"<0x{byte:02X}>"] for byte in range(256))
            )
        )
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._steps, self._merges, self._may_follow = (
            BoundedCache(self._step),
            BoundedCache(self._merges_of),
            BoundedCache(self._stay_apart),
        )
        self._best_ending = (
            self._unigram_ending if _is_unigram(processor) else self._bpe_ending
        )

    def marked(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalizer to the texts and replace each word marker with a space."""
        return pa.array(
            [
                self.processor.normalize(text.as_py()).replace(WORD_MARKER, " ")
                for text in texts
            ],
            pa.string(),
        )

    def _step(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a prefix of some piece, and the pieces that end the text, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = tuple(
            suffix for suffix in suffixes if suffix in self._ids or len(suffix) == 1
        )
        return next(suffix for suffix in suffixes if suffix in self._beginnings), pieces

    def _merges_of(self, piece: str) -> tuple[tuple[float, str, str], ...]:
        """Trace BPE on a piece, returning (score, first symbol, last symbol) before each merge and for the final state."""
        symbols, merges = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, _NEG_INF)
                for left, right in pairwise(symbols)
            ]
            merges.append(
                (best_score := max(scores, default=_NEG_INF), symbols[0], symbols[-1])
            )
            if best_score == _NEG_INF:
                return tuple(merges)
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check that BPE builds both pieces without merging across their boundary. The left is empty at a word start."""
        left, right = pair
        right_merges = self._merges[right]
        if not left or right_merges[-1][1] != right:
            return right_merges[-1][1] == right
        left_merges = self._merges[left]
        left_index = 0
        right_index = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_merges[left_index],
                right_merges[right_index],
            )
            boundary_score = self._scores.get(last + first, _NEG_INF)
            # Break ties in favor of the leftmost merge.
            if left_score >= boundary_score and left_score >= right_score:
                if left_score == _NEG_INF:
                    return True
                left_index += 1
            elif boundary_score >= right_score:
                return False
            else:
                right_index += 1

    def _bpe_ending(
        self, pieces: tuple[str, ...], lattice: list[_LatticeCell], suffix: str
    ) -> _LatticeCell:
        for piece in pieces[:-1]:
            if self._may_follow[lattice[-len(piece)][0], piece]:
                return piece, 0.0, suffix
        return pieces[-1], 0.0, suffix

    def _unigram_ending(
        self, pieces: tuple[str, ...], lattice: list[_LatticeCell], suffix: str
    ) -> _LatticeCell:
        # Match SentencePiece: sum in single precision and break ties in favor of the longer piece.
        scores = [
            np.float32(
                lattice[-len(piece)][1] + self._scores.get(piece, self._unknown_score)
            )
            for piece in pieces
        ]
        return pieces[scores.index(max(scores))], max(scores), suffix

    def _trace_back(self, lattice: list[_LatticeCell]) -> list[int]:
        ids, end = [], len(lattice) - 1
        while end:
            piece = lattice[end][0]
            end -= len(piece)
            if (piece_id := self._ids.get(piece)) is not None:
                ids.append(piece_id)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [self.processor.unk_id()]:
                ids.append(self.processor.unk_id())
        ids.reverse()
        return ids

    def _walk(self, sorted_words: Iterable[str]) -> pa.ListArray:
        lattice: list[_LatticeCell] = [("", 0.0, "")]
        ids = array("i")
        offsets = array("i", [0])
        previous_word = ""
        for word in sorted_words:
            prefix_length = 0
            for current_char, previous_char in zip(word, previous_word):
                if current_char != previous_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            suffix = lattice[-1][2]
            for char in word[prefix_length:]:
                suffix, pieces = self._steps[suffix + char]
                lattice.append(self._best_ending(pieces, lattice, suffix))
            ids.fromlist(self._trace_back(lattice))
            offsets.append(len(ids))
            previous_word = word
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of each word, given distinct words normalized by ``marked``."""
        order = pc.sort_indices(words).to_numpy()
        return self._walk(words.take(order).to_numpy(zero_copy_only=False)).take(
            np.argsort(order)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text."""
        words = split_words(self.marked(texts))
        return words.expand(self.segment(words.distinct))

    def works_word_by_word(self) -> bool:
        """Return False if the model has multi-word pieces, user-defined symbols (score 0) or an unsupported type."""
        probes = [
            "A  short probe, 12.",
            *(f"a{piece}a" for piece, score in self._scores.items() if score == 0),
        ]
        spans_words = any(" " in piece.lstrip(" ") for piece in self._ids)
        return not spans_words and self.encode(
            pa.array(probes)
        ).to_pylist() == self.processor.encode(probes)


def read_model(path: str) -> bytes:
    """Read and validate a ``.model`` file, returning the bytes to send to the executors."""
    with open(path, "rb") as file:
        model = file.read()
    if not Segmenter(model).works_word_by_word():
        raise ValueError(f"{path} cannot be encoded word by word.")
    return model
