"""Near-duplicate detection with SimHash fingerprints and Golay-code fuzzy hashing.

Texts are scanned once. Fingerprints are deduplicated first, so any number of exact copies collapses to one row. The
distinct fingerprints are joined on their blocking keys and verified by Hamming distance. Skewed buckets are split into
blocks, and each pair of blocks gets its own tile, so no task holds an entire large bucket and every candidate pair is
still compared. Tasks emit a spanning forest of the edges they find instead of the full edge list.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from threadmill.graph.components import connected_components
from threadmill.graph.network import Network
from threadmill.llm import golay
from threadmill.llm.columns import select_document_texts
from threadmill.llm.selection import document_key, select_kept_documents
from threadmill.operators.joins import lookup_join
from threadmill.operators.tasks import repartition_small_scan
from threadmill.workspace import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed 64-bit integer: the bits set in more than half of the text's shingle hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    bits = arrow_udf(fingerprint_batch, "bigint")(col("text").cast("binary"))
    return select_document_texts(documents).select(
        document_key("doc_id", "text").alias("key"), bits.alias("bits")
    )


def _with_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(golay.generate_blocking_keys(batch["bits"].to_numpy())),
            ["bucket", "bits"],
        )


def _assign_tiles(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Return ``tile`` and ``bits`` so that any two fingerprints sharing a key share a tile of about two blocks."""
    bucketed = repartition_small_scan(fingerprints).mapInArrow(
        _with_bucket_keys, "bucket bigint, bits bigint"
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_buckets = materialize(
        bucket_sizes.filter(col("blocks") > 1), "crowded-buckets"
    )
    block_count = coalesce("blocks", lit(1))
    block_pairs = lookup_join(bucketed, skewed_buckets, ["bucket"], "left").select(
        "bucket",
        "bits",
        pmod(xxhash64("bits"), block_count).alias("own"),
        explode(sequence(lit(0), block_count - 1)).alias("other"),
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return block_pairs.select(tile.alias("tile"), "bits")


def _union_components(root: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components at both ends of every edge (union-find) and return each node's root."""
    while len((edges := root[edges[:, root[edges[0]] != root[edges[1]]]])[0]):
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def build_spanning_forest(
    tiles: np.ndarray, bits: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the near-duplicate pairs within each tile. Rows must be sorted by tile."""
    same_tile = np.r_[False, tiles[1:] == tiles[:-1], False]
    tiles = tiles[same_tile[1:] | same_tile[:-1]]
    bits = bits[same_tile[1:] | same_tile[:-1]]
    nodes, row_to_node = np.unique(bits, return_inverse=True)
    root = np.arange(len(nodes))
    rows = np.arange(len(tiles))
    offset = 1
    tile_end = np.searchsorted(tiles, tiles, side="right")
    while len(rows := rows[rows + offset < tile_end[rows]]):
        matches = rows[
            np.bitwise_count((bits[rows] ^ bits[rows + offset]).view(np.uint64))
            <= max_distance
        ]
        root = _union_components(
            root, row_to_node[np.stack([matches, matches + offset])]
        )
        offset += 1
    is_child = root != np.arange(len(nodes))
    return nodes[root[is_child]], nodes[is_child]


def _find_near_duplicate_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_tile = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [last_tile, [batch["tile"].to_numpy(), batch["bits"].to_numpy()]]
            )
            last_tile = rows[:, rows[0] == rows[0, -1]]
            yield pa.record_batch(
                list(build_spanning_forest(*rows, max_distance)), ["source", "target"]
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        verify_candidates, "source bigint, target bigint"
    ).distinct()


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``bits`` with ``leader``, the key of its component's representative document."""
    if shingle_words < 1 or not 0 <= max_distance <= golay.MAX_ERRORS:
        raise ValueError(
            f"Shingles need a word, and the bit distance must lie between 0 and {golay.MAX_ERRORS}."
        )
    fingerprints = materialize(
        _compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    distinct = materialize(
        fingerprints.groupBy("bits").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    edges = materialize(
        _find_near_duplicate_edges(
            _assign_tiles(distinct.select("bits"), block_size), max_distance
        ),
        "fingerprint-links",
    )

    components = materialize(
        connected_components(Network(distinct.toDF("node", "first"), edges)),
        "fingerprint-groups",
    )
    representatives = components.groupBy("label").agg(
        F.min("first")["key"].alias("leader")
    )
    assignments = lookup_join(components, representatives, ["label"]).select(
        col("node").alias("bits"), "leader"
    )
    return lookup_join(fingerprints, assignments, ["bits"]).withColumn(
        "kept", col("key") == col("leader")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle forms a single shingle.
    Null and empty texts have fingerprint zero, which is matched like any other. Two fingerprints are connected if their
    Hamming distance is at most ``max_distance``. ``component_id`` is the smallest id in the connected component, and
    that document is kept. Null ids sort last. Duplicate rows produce duplicate results, and rows that share an id are
    each grouped by their own text. ``block_size`` controls the work per tile and never affects the result.
    """
    return _assign_components(
        documents, shingle_words, max_distance, block_size
    ).select(
        "key.doc_id",
        lpad(lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Return exactly one row, with all its columns, per group from ``find_near_duplicate_groups``."""
    members = _assign_components(documents, shingle_words, max_distance, block_size)
    return select_kept_documents(
        documents, members.groupBy("key", "kept").agg(count("*").alias("rows"))
    )
