"""Graph representation that assigns node IDs once, so that iterative algorithms shuffle only integers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    stack,
)

from threadmill.operators.joins import lookup_join
from threadmill.workspace import checkpoint, materialize


@dataclass(frozen=True)
class Network:
    """A weighted graph of ``nodes`` (``node``, ``site``, ``name``) and ``links`` (``source``, ``target``, ``weight``)."""

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def from_pairs(
        cls, pairs: DataFrame, source_col: str, target_col: str, weight_col: str
    ) -> "Network":
        """Build a graph from distinct pairs, assigning one node ID per combination of site and name."""
        edges = checkpoint(
            pairs.select(
                "site", source_col, target_col, col(weight_col).alias("weight")
            )
        )
        names = edges.select(
            "site", explode(array(source_col, target_col)).alias("name")
        ).distinct()
        indexed = names.sortWithinPartitions("name", "site").select(
            monotonically_increasing_id().alias("node"), "*"
        )
        nodes = materialize(indexed, "nodes")
        for id_col, name_col in (("source", source_col), ("target", target_col)):
            edges = lookup_join(
                edges, nodes.toDF(id_col, "site", name_col), [name_col, "site"]
            )
        return cls(
            nodes, materialize(edges.select("source", "target", "weight"), "links")
        )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    endpoints = stack(lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return edges.select(endpoints, *edges.columns[2:])


def join_node(
    df: DataFrame, key_col: str, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``nodes``, matching ``key_col`` to ``node``.

    Joining on the bitwise complements serves the same purpose as the hash in ``lookup_join``: it keeps the skewed
    partitions of high-degree nodes splittable.
    """
    join_condition = bitwise_not(key_col) == bitwise_not("_node")
    return df.join(nodes.withColumnRenamed("node", "_node"), join_condition, how).drop(
        "_node"
    )


def resolve_labels(nodes: DataFrame, label_mappings: list[DataFrame]) -> DataFrame:
    """Add each node's final ``label`` after applying a sequence of label mappings.

    The mappings get progressively smaller, so they are composed in reverse and ``nodes`` is joined only once.
    """
    resolved = None
    for mapping in reversed([nodes.withColumn("label", col("node")), *label_mappings]):
        if resolved is not None:
            joined = join_node(
                mapping,
                "label",
                resolved.select("node", col("label").alias("final")),
                "left",
            )
            mapping = joined.withColumn("label", coalesce("final", "label")).drop(
                "final"
            )
        resolved = mapping
    return resolved


def add_group_name_and_size(
    nodes: DataFrame, name_col: str, size_col: str
) -> DataFrame:
    """Add the minimum node name and the node count of each node's ``label`` group."""
    nodes = checkpoint(nodes)
    groups = nodes.groupBy(col("label").alias("node")).agg(
        F.min("name").alias(name_col), count("*").alias(size_col)
    )
    return join_node(nodes, "label", groups)
