"""Weighted PageRank per site, with a guaranteed relative error bound for every node.

Every node starts with a residual (``pending``) of 1. Pushing a residual adds it to the node's ``total`` and propagates
``damping`` times that amount along its outgoing edges as new residual. Normalizing the final totals to sum to 1 per
site is equivalent to distributing teleport and dangling-node mass uniformly over the site. If no residual exceeds e,
each total has a relative error of at most e, because the limit is the result of pushing a residual of 1 everywhere.

Plain power iteration needs about 60 passes over the edges to converge. Here each cycle of iterations ends by applying,
per site, the linear combination of its iterates that minimizes the residual (reduced rank extrapolation; Sidi, 2008),
which cuts this to about 20.
"""

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    struct,
    zeroifnull,
)

from threadmill.graph.network import Network, join_node
from threadmill.operators.joins import lookup_join
from threadmill.workspace import cached, checkpoint, materialize

_ITERATIONS_PER_CYCLE = 10
# Extrapolation can stall on pathological graphs, so later cycles fall back to plain iteration, which always converges.
_EXTRAPOLATED_CYCLES = 5


def _propagate_residuals(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the nodes with a ``waves`` array of the current residual and the residual after each iteration."""
    residuals = [state.select("node", col("pending").alias("amount"))]
    incoming_sum = F.sum(col("share") * col("amount")).alias("amount")
    for _ in range(_ITERATIONS_PER_CYCLE):
        contributions = join_node(transitions, "source", residuals[-1])
        residuals.append(
            checkpoint(
                contributions.groupBy(col("target").alias("node")).agg(incoming_sum)
            )
        )
    unioned = reduce(
        DataFrame.union,
        (df.withColumn("wave", lit(i)) for i, df in enumerate(residuals)),
    )
    residual_map = map_from_entries(collect_list(struct("wave", "amount")))
    residual_array = array(
        *(zeroifnull(col("by_wave")[i]) for i in range(_ITERATIONS_PER_CYCLE + 1))
    )
    node_residuals = unioned.groupBy("node").agg(residual_map.alias("by_wave"))
    return state.join(node_residuals, "node").select(
        "node", "site", "total", residual_array.alias("waves")
    )


def _solve_least_squares(equations: pd.DataFrame) -> pd.DataFrame:
    augmented = np.stack(equations.sort_values("row_no")["products"])
    weights = np.linalg.lstsq(augmented[:, :-1], augmented[:, -1], rcond=1e-13)[0]
    return pd.DataFrame({"site": equations["site"][:1], "extra": [weights]})


def _fit_extrapolation_weights(
    nodes: DataFrame, deltas: list[Column], last_residual: Column
) -> DataFrame:
    """Fit the ``extra`` weight of each iterate per site, minimizing the sum of squared remaining residuals."""
    dot_products = array(
        *(F.sum(col("drop") * column) for column in (*deltas, last_residual))
    )
    return (
        nodes.select("*", posexplode(array(*deltas)).alias("row_no", "drop"))
        .groupBy("site", "row_no")
        .agg(dot_products.alias("products"))
        .groupBy("site")
        .applyInPandas(_solve_least_squares, "site string, extra array<double>")
    )


def _apply_residuals(nodes: DataFrame, extrapolate: bool) -> DataFrame:
    residuals = [col("waves")[i] for i in range(_ITERATIONS_PER_CYCLE + 1)]
    deltas = [
        residual - next_residual
        for residual, next_residual in zip(residuals, residuals[1:])
    ]
    weights = [
        col("extra")[i] if extrapolate else 0.0 for i in range(_ITERATIONS_PER_CYCLE)
    ]
    if extrapolate:
        nodes = checkpoint(nodes)
        nodes = lookup_join(
            nodes, _fit_extrapolation_weights(nodes, deltas, residuals[-1]), ["site"]
        )
    total = col("total") + sum(
        (1 + weight) * residual for weight, residual in zip(weights, residuals)
    )
    new_residual = residuals[-1] - sum(
        weight * delta for weight, delta in zip(weights, deltas)
    )
    return checkpoint(
        nodes.select(
            "node", "site", total.alias("total"), new_residual.alias("pending")
        )
    )


def page_rank(
    network: Network, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each node's ``site``, ``name`` and PageRank ``score``, with a relative error of at most ``tolerance``."""
    out_weights = network.links.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    transition_weight = (damping * col("weight") / col("out_weight")).alias("share")
    edges = join_node(network.links, "source", out_weights).select(
        "source", "target", transition_weight
    )

    # Use a tighter threshold because normalization can add the error of the site total to a node's own error.
    is_unconverged = F.abs("pending") > tolerance / (2 + tolerance)
    state = network.nodes.select(
        "node", "site", lit(0.0).alias("total"), lit(1.0).alias("pending")
    )
    converged_states = []
    for cycle in count():
        with cached(edges, "shares") as transitions:
            state = _apply_residuals(
                _propagate_residuals(state, transitions),
                extrapolate=cycle < _EXTRAPOLATED_CYCLES,
            )
        unconverged_sites = checkpoint(
            state.where(is_unconverged).select("site").distinct()
        )
        if unconverged_sites.isEmpty():
            break
        # Exclude converged sites from the remaining cycles.
        converged_states.append(
            lookup_join(state, unconverged_sites, ["site"], "left_anti")
        )
        state = materialize(
            lookup_join(state, unconverged_sites, ["site"], "left_semi"), "unsettled"
        )
        edges = join_node(transitions, "source", state.select("node"), "left_semi")
    state = reduce(DataFrame.unionByName, converged_states, state)
    site_totals = state.groupBy("site").agg(F.sum("total").alias("site_total"))
    scored = lookup_join(
        network.nodes.join(state.drop("site"), "node"), site_totals, ["site"]
    )
    return scored.select(
        "site", "name", (col("total") / col("site_total")).alias("score")
    )
