"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration rehashes the nodes, labels each with the lowest-hash node in its neighbourhood, and contracts the graph
by label. Using direct neighbours alone removes a constant fraction of the nodes per iteration, so even a long path
converges in O(log n) iterations. The neighbourhood also includes every node reachable within the same Arrow batch of
edges, which needs no shuffle and saves the many iterations that small remaining subgraphs would otherwise take.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, min_by, xxhash64

from threadmill.graph.network import Network, resolve_labels, join_node
from threadmill.workspace import checkpoint, materialize


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash node reachable within its batch of edges, and include that hash."""
    for batch in batches:
        source, target, source_hash, target_hash = (
            column.to_numpy() for column in batch.columns
        )
        nodes, first_idx, endpoint_idx = np.unique(
            np.r_[source, target], return_index=True, return_inverse=True
        )
        hashes = np.r_[source_hash, target_hash][first_idx]
        order = np.argsort(hashes)
        edges = np.argsort(order)[endpoint_idx].reshape(2, -1)

        root = np.arange(len(nodes))
        while (edges[0] != edges[1]).any():
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            edges = root[edges]
        yield pa.record_batch(
            {
                "node": nodes[order],
                "label": nodes[order][root],
                "hash": hashes[order][root],
            }
        )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, then drop self-loops and duplicates."""
    labelled = join_node(
        join_node(edges, "source", labels.toDF("node", "a")),
        "target",
        labels.toDF("node", "b"),
    )
    normalized = labelled.select(
        least("a", "b").alias("source"), greatest("a", "b").alias("target")
    )
    return normalized.filter(col("source") != col("target")).distinct()


def connected_components(network: Network) -> DataFrame:
    """Return the nodes with a ``label`` that uniquely identifies their connected component."""
    edges = network.links.select("source", "target")
    label_mappings = []
    while not edges.isEmpty():
        hashed = edges.select(
            "*",
            *(
                xxhash64(lit(len(label_mappings)), endpoint)
                for endpoint in edges.columns
            )
        )
        candidates = hashed.mapInArrow(
            _find_local_components, "node bigint, label bigint, hash bigint"
        )
        label_mappings.append(
            checkpoint(
                candidates.groupBy("node").agg(min_by("label", "hash").alias("label"))
            )
        )
        edges = materialize(
            _contract_edges(edges, label_mappings[-1]), "component-links"
        )
    return resolve_labels(network.nodes, label_mappings)
