"""Line-level deduplication: use pairwise alignment to remove blocks that also appear in an earlier document.

Every shared block is covered by minimal blocks, the shortest runs of lines that meet the word threshold. Each minimal
block pairs the later documents that contain it with the earliest one. This finds every block with at most a few
candidate pairs per line, regardless of how many documents share it. Pairs are aligned on line hashes; the text is only
joined back to remove lines. Runs below the word threshold are filtered by document frequency.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from threadmill.llm.columns import select_document_texts, word_count
from threadmill.llm.patience import find_common_blocks
from threadmill.llm.selection import document_key
from threadmill.operators.joins import lookup_join
from threadmill.operators.tasks import flat_map
from threadmill.workspace import materialize


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the line ``hashes`` and per-line word counts (``words``) of each distinct document."""
    lines = texts.filter(col("doc_id").isNotNull()).select(
        "key", split("text", "\n").alias("lines")
    )
    hashes = transform("lines", lambda line: unhex(md5(line)))
    hashed = lines.select(
        "key", hashes.alias("hashes"), transform("lines", word_count).alias("words")
    )
    return hashed.dropDuplicates(["key"])


def _digest(parts: list) -> bytes:
    return blake2b(repr(parts).encode(), digest_size=16).digest()


def _iter_minimal_blocks(
    hashes: list[bytes], word_counts: list[int], min_words: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield (hash, start, stop) for the shortest runs of at least ``min_words`` that start or end at each line."""
    for step in (1, -1):
        ordered = hashes[::step]
        prefix_sums = [0, *accumulate(word_counts[::step])]
        run_hash = b""
        for start in reversed(range(len(hashes))):
            if (
                stop := bisect_left(
                    prefix_sums, prefix_sums[start] + min_words, start + 1
                )
            ) <= len(hashes):
                # Chain a blank line onto the following run's hash to avoid rehashing a long gap for every line.
                is_blank = prefix_sums[start] == prefix_sums[start + 1]
                run_hash = _digest(
                    [step, ordered[start], run_hash]
                    if is_blank
                    else ordered[start:stop][::step]
                )
                yield (
                    (run_hash, start, stop)
                    if step == 1
                    else (run_hash, len(hashes) - stop, len(hashes) - start)
                )


def _iter_short_runs(
    hashes: list[bytes], word_counts: list[int], min_words: int
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield (hash, start, stop, word count) for each run below ``min_words`` that starts and ends on non-blank lines."""
    non_blank_indices = [index for index, count in enumerate(word_counts) if count]
    for rank, start in enumerate(non_blank_indices):
        ends = non_blank_indices[rank : rank + min_words]
        for end, run_words in zip(
            ends, accumulate(word_counts[index] for index in ends)
        ):
            if run_words >= min_words:
                break
            yield _digest(hashes[start : end + 1]), start, end + 1, run_words


def _find_duplicate_runs(hashed: DataFrame, min_block_words: int) -> DataFrame:
    """Return the runs of each ``key`` that also occur in an earlier document, with the earliest one as ``earlier``.

    Runs below the block threshold also include their word count (``words``) and the ``lines`` of all occurrences.
    """

    def extract_runs(
        key: dict, hashes: list[bytes], words: list[int]
    ) -> Iterator[tuple]:
        for run_hash in {
            run_hash
            for run_hash, _, _ in _iter_minimal_blocks(hashes, words, min_block_words)
        }:
            yield key, run_hash, True, None, None
        doc_words = sum(words)
        lines_by_run = defaultdict(list)
        for run_hash, start, stop, run_words in _iter_short_runs(
            hashes, words, min_block_words
        ):
            lines_by_run[run_hash, run_words] += range(start, stop)
        for (run_hash, run_words), line_indices in lines_by_run.items():
            yield key, run_hash, run_words == doc_words, run_words, line_indices

    key_type = hashed.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, run binary, is_block boolean, words int, lines array<int>"
    )
    runs = materialize(flat_map(hashed, extract_runs, schema), "line-runs")
    run_stats = runs.groupBy("run").agg(
        F.min("key").alias("earlier"), F.count("*").alias("holders")
    )
    shared_runs = lookup_join(runs, run_stats.filter(col("holders") > 1), ["run"])
    return shared_runs.filter(col("key.doc_id") > col("earlier.doc_id"))


def find_duplicate_lines(
    hashes: list[bytes],
    word_counts: list[int],
    other_hashes: list[bytes],
    min_words: int,
) -> list[int]:
    """Return the indices in ``hashes`` of all blocks of at least ``min_words`` shared with ``other_hashes``.

    Alignment preserves line order and matches each line at most once, so it misses moved or repeated blocks. The
    remaining lines are matched by minimal block hash, which takes a single pass for any number of copies.
    """
    blocks = find_common_blocks(hashes, other_hashes)
    duplicates = {
        i
        for block in blocks
        if sum(word_counts[i] for i in block) >= min_words
        for i in block
    }
    if not set(other_hashes).isdisjoint(
        line_hash for i, line_hash in enumerate(hashes) if i not in duplicates
    ):
        counts_by_hash = dict(zip(hashes, word_counts))
        # A line missing from this document cannot be in a shared block, so it is safe to end runs there.
        other_counts = [
            counts_by_hash.get(line_hash, min_words) for line_hash in other_hashes
        ]
        other_runs = {
            run
            for run, _, _ in _iter_minimal_blocks(other_hashes, other_counts, min_words)
        }
        spans = [
            (start, stop)
            for run, start, stop in _iter_minimal_blocks(hashes, word_counts, min_words)
            if run in other_runs
        ]
        max_stop = 0
        for start, stop in sorted(spans):
            duplicates.update(range(max(start, max_stop), stop))
            max_stop = max(max_stop, stop)
    return sorted(duplicates)


def _find_boilerplate(
    duplicate_runs: DataFrame, min_block_words: int, max_doc_freq: int
) -> DataFrame:
    """Return ``key`` and ``lines`` for short runs whose document frequency is too high to be coincidental."""
    words, doc_freq = col("words"), col("holders")
    meets_threshold = (words > 1) & (words * (doc_freq - 1) >= min_block_words)
    return duplicate_runs.filter(
        words.isNotNull() & (meets_threshold | (doc_freq > max_doc_freq))
    ).select("key", "lines")


def _find_duplicate_lines(
    hashed: DataFrame,
    duplicate_runs: DataFrame,
    min_block_words: int,
    max_doc_freq: int,
) -> DataFrame:
    def align_pair(
        key: dict, hashes: list[bytes], words: list[int], earlier_hashes: list[bytes]
    ) -> Iterator[tuple]:
        if line_indices := find_duplicate_lines(
            hashes, words, earlier_hashes, min(min_block_words, sum(words))
        ):
            yield key, line_indices

    candidate_pairs = (
        duplicate_runs.filter("is_block").select("key", "earlier").distinct()
    )
    earlier_docs = hashed.select(
        col("key").alias("earlier"), col("hashes").alias("earlier_hashes")
    )
    hashed_pairs = lookup_join(
        lookup_join(candidate_pairs, hashed, ["key"]), earlier_docs, ["earlier"]
    )
    schema = f"key {hashed.schema['key'].dataType.simpleString()}, lines array<int>"
    duplicates = flat_map(
        hashed_pairs.select("key", "hashes", "words", "earlier_hashes"),
        align_pair,
        schema,
    )
    duplicates = duplicates.union(
        _find_boilerplate(duplicate_runs, min_block_words, max_doc_freq)
    )
    duplicate_lines = duplicates.select("key", explode("lines").alias("line"))
    return duplicate_lines.groupBy("key").agg(
        sort_array(collect_set("line")).alias("removed_lines")
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(kept_indices, lambda index: lines[index]), "\n")


def remove_repeated_blocks(
    documents: DataFrame, min_block_words: int = 8, max_doc_freq: int = 50
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and zero-based ``removed_lines``.

    Lines are split on LF and compared exactly using 128-bit hashes. Documents are ordered by id, and each is aligned
    with the earliest document containing each of its minimal blocks. A shared block is removed if it has at least
    ``min_block_words`` words or contains all of the document's words, so short coincidental matches are kept. Blocks
    are removed even if moved or repeated in the later document. Lines that repeat only within one document are kept.

    A shorter line or run of lines is removed from all but the earliest document if its word count times the number of
    additional documents reaches ``min_block_words``, or if it occurs in more than ``max_doc_freq`` distinct documents.
    Single words often match by chance, so only the second rule applies to them.

    Null text is returned as an empty string, and texts are aligned in full regardless of length. Rows with a null id
    are neither deduplicated nor compared against. Rows with the same id are not deduplicated against each other, and
    duplicate input rows produce duplicate output rows.
    """
    texts = select_document_texts(documents).withColumn(
        "key", document_key("doc_id", "text")
    )
    hashed = materialize(_hash_lines(texts), "line-hashes")
    duplicate_runs = _find_duplicate_runs(hashed, min_block_words)
    removals = materialize(
        _find_duplicate_lines(hashed, duplicate_runs, min_block_words, max_doc_freq),
        "removed-lines",
    )

    joined = lookup_join(texts, removals, ["key"], "left").withColumn(
        "lines", split("text", "\n")
    )
    removed = col("removed_lines")
    return joined.select(
        "doc_id",
        when(removed.isNull(), col("text"))
        .otherwise(_remove_lines(col("lines"), removed))
        .alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        coalesce(removed, array()).alias("removed_lines"),
    )
