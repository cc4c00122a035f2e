"""Naive reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction

import numpy as np
from xxhash import xxh64_intdigest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_clusters(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using all-pairs Hamming distances."""
    ids = sorted(fingerprints)
    bits = np.array([fingerprints[doc_id] % (1 << 64) for doc_id in ids], np.uint64)
    component_ids: dict[int, int] = {}
    for root in range(len(ids)):
        stack = [root]
        while stack:
            if ids[node := stack.pop()] not in component_ids:
                component_ids[ids[node]] = ids[root]
                neighbours = np.flatnonzero(
                    np.bitwise_count(bits ^ bits[node]) <= max_distance
                )
                stack += [
                    neighbour
                    for neighbour in neighbours
                    if ids[neighbour] not in component_ids
                ]
    return component_ids


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def mix_targets(
    sizes: dict, weights: dict, total_share: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    capped: dict = {}
    while True:
        remaining_budget = Fraction(total_share) * sum(sizes.values()) - sum(
            capped.values()
        )
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            source: remaining_budget * weight / (sum(uncapped_weights.values()) or 1)
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        capped |= newly_capped
