"""Community detection by greedy modularity clustering, with many merges per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when, xxhash64

from threadmill.graph.network import (
    Network,
    symmetrize_edges,
    resolve_labels,
    join_node,
)
from threadmill.operators.joins import lookup_join
from threadmill.workspace import checkpoint, materialize

# A community's seed is the hash of a member's name. Unlike a node ID, it does not depend on which other sites exist.
_COMMUNITY_COLUMNS = ["site_volume", "volume", "seed"]


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate edges between the communities in ``labels``, adding the volume and seed of both endpoints."""
    communities = (
        labels.groupBy("label")
        .agg(F.sum("volume"), F.min("seed"))
        .toDF("node", "volume", "seed")
    )
    sources = join_node(labels.drop("volume", "seed"), "label", communities).select(
        "node", "label", *_COMMUNITY_COLUMNS
    )
    targets = sources.select("node", "label", "volume", "seed").toDF(
        "node", "other", "other_volume", "other_seed"
    )
    return (
        join_node(
            join_node(edges.select("source", "target", "weight"), "source", sources),
            "target",
            targets,
        )
        .filter(col("label") != col("other"))
        .groupBy(
            col("label").alias("source"),
            col("other").alias("target"),
            *_COMMUNITY_COLUMNS,
            "other_volume",
            "other_seed"
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _propose_merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each community with a positive modularity gain, its best ``target`` and a ``leaves`` flag to request it.

    A community does not merge into one with less than half its volume; the smaller one should pick its own target.
    It also stays in place if a community proposing to join it has a higher pseudorandom priority, which breaks up
    long chains of proposals.
    """
    gain = col("weight") - col("volume").cast("double") * col("other_volume") / col(
        "site_volume"
    )
    tie_breaker = xxhash64(col("seed").bitwiseXOR(col("other_seed")))
    candidate = struct(
        gain,
        tie_breaker,
        "target",
        (2 * col("other_volume") >= col("volume")).alias("wanted"),
    )
    best = (
        edges.filter(gain > 0)
        .groupBy(col("source").alias("node"), *_COMMUNITY_COLUMNS)
        .agg(F.max(candidate).alias("best"))
    )

    priority = when(col("best.wanted"), xxhash64("seed", lit(iteration)))
    proposal = struct(*_COMMUNITY_COLUMNS, "best.target", priority.alias("lot"))
    self_message = ("node", proposal, lit(None))
    target_message = ("best.target", lit(None), priority)
    messages = best.select(
        stack(lit(2), *self_message, *target_message).alias("node", "wish", "bid")
    )
    received = (
        messages.groupBy("node")
        .agg(F.max("wish").alias("wish"), F.max("bid").alias("bid"))
        .dropna(subset="wish")
    )
    should_merge = col("wish.lot").isNotNull() & (
        col("bid").isNull() | (col("bid") < col("wish.lot"))
    )
    return received.select("node", "wish.*", should_merge.alias("leaves"))


def _resolve_merges(proposals: DataFrame) -> DataFrame:
    """Set ``label`` to the target if a community requests a merge and its target does not, otherwise to its own ID."""
    label = when(col("leaves") & ~col("target_leaves"), col("target")).otherwise(
        col("node")
    )
    targets = proposals.select("node", col("leaves").alias("target_leaves"))
    return join_node(proposals, "target", targets).select(
        "node", *_COMMUNITY_COLUMNS, label.alias("label")
    )


def detect_communities(network: Network) -> DataFrame:
    """Return the nodes with their ``volume`` (weighted degree) and a community ``label``.

    Each iteration merges communities into the neighbour with the highest modularity gain and contracts the graph,
    until no merge has a positive gain. Gains are additive, so a community with no positive gain will never have one
    and is excluded from later iterations. Only adjacent communities merge, so every community is connected and sites
    are independent of each other.
    """
    edges = symmetrize_edges(network.links)
    volumes = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("volume")
    )
    nodes = checkpoint(network.nodes.join(volumes, "node"))
    site_volumes = nodes.groupBy("site").agg(F.sum("volume").alias("site_volume"))
    labels = lookup_join(nodes, site_volumes, ["site"]).withColumns(
        {"label": col("node"), "seed": xxhash64("name")}
    )

    label_mappings = []
    while True:
        edges = materialize(_contract_edges(edges, labels), "community-links")
        proposals = checkpoint(_propose_merges(edges, len(label_mappings)))
        if proposals.isEmpty():
            return resolve_labels(nodes, label_mappings)
        labels = checkpoint(_resolve_merges(proposals))
        label_mappings.append(labels)
