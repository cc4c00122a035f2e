"""Blocking keys based on the binary Golay code: fingerprints within Hamming distance 3 share at least one key.

The Golay code is a perfect code, so every 23-bit word decodes to exactly one of 4,096 codewords. Words at Hamming
distance 1 from it decode to the same codeword or to one of five others. The 12-bit indices of these nearby codewords
are the word's fuzzy hashes, and two words that differ in one bit always have one in common.

Each fingerprint is split into two Golay segments and an 18-bit tail. A single index would produce oversized buckets,
so each layout below concatenates several parts into a key of at least 30 bits. Every distribution of three bit errors
across the parts is tolerated by at least one layout. Each fingerprint produces 37 keys on average.
"""

from itertools import combinations

import numpy as np

MAX_ERRORS = 3
SEGMENT_BITS = 23
_CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator polynomial of the (23, 12) Golay code.
_GENERATOR_POLYNOMIAL = 0b110001110101

_FULL_TAIL_MASK = (1 << 18) - 1
_HALF_TAIL_MASKS = ((1 << 9) - 1, ((1 << 9) - 1) << 9)
# (first segment mode, second segment mode, tail mask). "near" tolerates one bit error; "any" ignores the segment.
_KEY_LAYOUTS = (
    # No errors in the tail: at least one segment has at most one error.
    ("near", "any", _FULL_TAIL_MASK),
    ("any", "near", _FULL_TAIL_MASK),
    # One error in the tail: one half is intact. Either both segments have one error, or one segment has none.
    *(("near", "near", mask) for mask in _HALF_TAIL_MASKS),
    *(("same", "any", mask) for mask in _HALF_TAIL_MASKS),
    *(("any", "same", mask) for mask in _HALF_TAIL_MASKS),
    # Two or three errors in the tail: at most one error across both segments.
    ("same", "near", 0),
    ("near", "same", 0),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for bit in range(SEGMENT_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Return the 2,048 error patterns of weight at most 3, indexed by syndrome. Each syndrome occurs exactly once."""
    error_positions = (
        bits
        for weight in range(4)
        for bits in combinations(range(SEGMENT_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return errors[np.argsort(_compute_syndromes(errors))]


def _build_codeword_offsets() -> np.ndarray:
    """Return six XOR masks per syndrome that map a word to its nearby codewords, nearest first, padded with -1."""
    errors = _build_syndrome_table()
    bit_flips = 1 << np.arange(SEGMENT_BITS)
    neighbour_offsets = (
        errors[np.arange(len(errors))[:, None] ^ _compute_syndromes(bit_flips)]
        ^ bit_flips
    )
    offsets = np.full((len(errors), 6), -1)
    for row, nearest, candidates in zip(
        offsets, errors.tolist(), neighbour_offsets.tolist()
    ):
        distinct = list(dict.fromkeys([nearest, *candidates]))
        row[: len(distinct)] = distinct
    return offsets


_CODEWORD_OFFSETS = _build_codeword_offsets()


def find_nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return a row of codeword indices per segment: its own codeword, then up to five others, with -1 in unused slots.

    When two neighbouring words decode differently, only one needs to emit the other's codeword. The one with the
    shorter forward distance modulo 4,096 emits it, which halves the number of keys without skewing towards any index.
    """
    offsets = _CODEWORD_OFFSETS[_compute_syndromes(segments)]
    indices = (segments[:, None] ^ offsets) >> _CHECK_BITS
    is_ahead = (indices - indices[:, :1]) % 4096 <= 2048
    return np.where((offsets >= 0) & is_ahead, indices, -1)


def generate_blocking_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all blocking keys and the signed 64-bit fingerprint that produced each key."""
    tails = fingerprints >> (2 * SEGMENT_BITS)
    segments = (
        (fingerprints >> shift) & ((1 << SEGMENT_BITS) - 1)
        for shift in (0, SEGMENT_BITS)
    )
    first_by_mode, second_by_mode = (
        {
            "near": find_nearby_codewords(bits),
            "same": bits[:, None],
            "any": np.zeros_like(bits)[:, None],
        }
        for bits in segments
    )
    keys, key_fingerprints = [], []
    for layout_id, (first_mode, second_mode, tail_mask) in enumerate(_KEY_LAYOUTS):
        left = first_by_mode[first_mode]
        right = second_by_mode[second_mode]
        row, left_col, right_col = np.nonzero(
            (left >= 0)[:, :, None] & (right >= 0)[:, None, :]
        )
        prefixes = (
            left[row, left_col] << (SEGMENT_BITS if second_mode == "same" else 12)
            | right[row, right_col]
        )
        keys.append(
            (prefixes << 18 | tails[row] & tail_mask) * len(_KEY_LAYOUTS) + layout_id
        )
        key_fingerprints.append(fingerprints[row])
    return np.concatenate(keys), np.concatenate(key_fingerprints)
