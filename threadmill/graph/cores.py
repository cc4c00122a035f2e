"""Exact k-core decomposition by blockwise refinement (based on Montresor, De Pellegrini and Miorandi, 2013).

Each node's estimate starts at its degree. Every iteration hash-partitions a site's unconverged nodes into blocks with
a bounded number of edges, then fully peels each block while holding the estimates outside it fixed. Estimates decrease
monotonically and converge to the core numbers.

A decrease from a to b can only lower estimates in (b, a], and never below b. After each iteration, nodes outside the
range of their site's decreases have therefore converged. Of the rest, only neighbours of an updated node are
recomputed, until all unconverged nodes fit in a single block, which completes the site.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, when, xxhash64

from threadmill.graph.network import Network, symmetrize_edges, join_node
from threadmill.operators.joins import lookup_join
from threadmill.workspace import cached, materialize


def _peel_block(block: pa.Table) -> pa.Table:
    """Peel one block and return each node's new core estimate as ``lowered``.

    Each input row links a ``node`` to one ``peer`` in the block, or to ``count`` external neighbours that share the
    same ``estimate``.
    """
    nodes, node_idx = np.unique(block["node"].to_numpy(), return_inverse=True)
    counts = block["count"].to_numpy()
    is_internal = block["peer"].is_valid().to_numpy()
    peer_idx = np.searchsorted(nodes, block["peer"].drop_null().to_numpy())
    offsets = np.searchsorted(np.sort(peer_idx), np.arange(len(nodes) + 1))
    adjacency = pa.ListArray.from_arrays(
        offsets, node_idx[is_internal][np.argsort(peer_idx)]
    )
    external_estimates = np.where(is_internal, 0, block["estimate"].to_numpy())

    degrees = np.bincount(node_idx, counts)
    estimates = np.zeros(len(nodes), np.int64)
    k = 0
    while not estimates.all():
        k += 1
        degrees -= np.bincount(node_idx, counts * (external_estimates == k))
        frontier = np.flatnonzero((estimates == 0) & (degrees <= k))
        while len(frontier):
            estimates[frontier] = k
            neighbours = adjacency.take(frontier).flatten().to_numpy()
            np.subtract.at(degrees, neighbours, 1)
            frontier = np.unique(
                neighbours[(estimates[neighbours] == 0) & (degrees[neighbours] <= k)]
            )
    return pa.table({"node": nodes, "lowered": estimates})


def _update_core_estimates(
    edges: DataFrame, state: DataFrame, links_per_block: int, iteration: int
) -> DataFrame:
    """Run one iteration, adding the site's number of ``blocks`` and a ``lowered`` estimate where it decreased."""
    num_blocks = ceil(F.sum("neighbour_count") / links_per_block).alias("blocks")
    is_active = col("is_open") & (col("is_due") | (col("blocks") == 1))
    block_id = when(
        is_active, xxhash64("site", pmod(xxhash64("node", lit(iteration)), "blocks"))
    )
    assigned = lookup_join(
        state, state.filter("is_open").groupBy("site").agg(num_blocks), ["site"], "left"
    )
    assigned = assigned.withColumn("block", block_id)

    active_edges = join_node(
        edges, "target", assigned.filter(is_active).select("node", "block")
    )
    messages = join_node(
        active_edges,
        "source",
        assigned.select("node", "estimate", col("block").alias("source_block")),
    )
    peer = when(col("source_block") == col("block"), col("source")).alias("peer")
    # Pre-aggregate external neighbours by estimate before the shuffle, so even a high-degree node produces few rows.
    counts = messages.groupBy(
        "block", col("target").alias("node"), peer, "estimate"
    ).count()
    peeled = assigned.join(
        counts.groupBy("block").applyInArrow(
            _peel_block, "node bigint, lowered bigint"
        ),
        "node",
        "left",
    )
    return peeled.withColumn(
        "lowered", when(col("lowered") < col("estimate"), col("lowered"))
    )


def _filter_unconverged(edges: DataFrame, peeled: DataFrame) -> DataFrame:
    """Return the updated state for the sites that need another iteration."""
    updated = peeled.filter(col("lowered").isNotNull() & (col("blocks") > 1))
    ranges = updated.groupBy("site").agg(
        F.min("lowered").alias("lowest"), F.max("estimate").alias("highest")
    )
    affected_nodes = (
        join_node(edges, "source", updated.select("node"))
        .select("target", lit(True))
        .distinct()
    )
    estimate = coalesce("lowered", "estimate")
    return (
        lookup_join(peeled, ranges, ["site"])
        .join(affected_nodes.toDF("node", "has_heard"), "node", "left")
        .select(
            "node",
            "site",
            "neighbour_count",
            estimate.alias("estimate"),
            ((estimate > col("lowest")) & (estimate <= col("highest"))).alias(
                "is_open"
            ),
            col("has_heard").isNotNull().alias("is_due"),
        )
    )


def core_numbers(network: Network, links_per_block: int = 500_000) -> DataFrame:
    """Return the nodes with their ``neighbour_count`` and ``core_number``. Block size only affects performance."""
    with cached(
        symmetrize_edges(network.links.select("source", "target")).distinct(),
        "neighbours",
    ) as edges:
        degrees = edges.groupBy(col("source").alias("node")).agg(
            count("*").alias("neighbour_count")
        )
        nodes = materialize(network.nodes.join(degrees, "node"), "degrees")
        initial = {
            "estimate": col("neighbour_count"),
            "is_open": col("neighbour_count") > 1,
            "is_due": lit(True),
        }
        state, estimates = nodes.drop("name").withColumns(initial), [
            nodes.select("node", "neighbour_count")
        ]
        while not state.isEmpty():
            peeled = materialize(
                _update_core_estimates(edges, state, links_per_block, len(estimates)),
                "core-pass",
            )
            estimates.append(peeled.select("node", "lowered").dropna())
            state = materialize(_filter_unconverged(edges, peeled), "core-estimates")
    cores = (
        reduce(DataFrame.union, estimates)
        .groupBy("node")
        .agg(F.min("neighbour_count").alias("core_number"))
    )
    return nodes.join(cores, "node")
