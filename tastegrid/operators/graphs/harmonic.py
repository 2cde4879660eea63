"""Propagate values from anchor nodes until every other node equals the weighted mean of its neighbours.

The result is the graph's harmonic function (Zhu, Ghahramani and Lafferty, 2003). A distributed solver
needs one pass per link of a chain, so each task first solves its local subgraph as a warm start. The
distributed passes then only correct components that were too large for a single task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr

from tastegrid.operators.graphs.components import connected_components
from tastegrid.operators.graphs.linear_system import solve
from tastegrid.scale.blocks import map_blocks
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.scratch import materialize

_TOLERANCE = 1e-10

# If a block has not converged by this limit, the distributed solver corrects the remaining error.
_MAX_BLOCK_ITERATIONS = 20_000


def propagate_values(links: DataFrame) -> DataFrame:
    """Return the `value` and total link `weight` of each `node` that has a path to an anchor.

    `links` has one row per link of each non-anchor node: `node`, `other`, `weight` and, if the other
    endpoint is an anchor, its value as `anchor`.
    """
    links = materialize(
        _filter_anchored_components(materialize(links)).orderBy("component", "node")
    )
    node_key = JoinKey(links, "node")
    other_key = JoinKey(links, "other")
    estimates = map_blocks(
        links, _solve_block, links.selectExpr("node", "0D AS guess").schema
    )
    estimates = materialize(estimates.groupBy("node").agg(avg("guess").alias("guess")))
    equations = materialize(
        other_key.join(
            node_key.join(links, estimates),
            estimates.toDF("other", "other_guess"),
            "left",
        )
        .groupBy(col("node").alias("key"), "guess")
        .agg(
            expr("sum(weight) AS diagonal"),
            expr("sum(weight * (coalesce(anchor, other_guess) - guess)) AS target"),
        )
    )

    def weight_neighbour_values(values: DataFrame) -> DataFrame:
        neighbour_values = other_key.join(
            links.filter("anchor IS NULL"), values.withColumnRenamed("key", "other")
        )
        return neighbour_values.selectExpr("node AS key", "weight * value AS value")

    corrections = solve(equations, weight_neighbour_values, _TOLERANCE)
    return equations.join(corrections, "key").selectExpr(
        "key AS node", "diagonal AS weight", "guess + value AS value"
    )


def _filter_anchored_components(links: DataFrame) -> DataFrame:
    """Add `component` to the links and keep only components that are adjacent to an anchor."""
    components = connected_components(
        links.filter("anchor IS NULL").selectExpr("node AS source", "other AS target")
    )
    labelled = lookup_join(links, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    anchored = labelled.filter("anchor IS NOT NULL").select("component").distinct()
    return lookup_join(labelled, anchored, "component", "semi")


def _solve_block(links: pa.Table) -> pa.Table:
    """Solve one block with the conjugate gradient method, fixing nodes in other blocks at 0."""
    nodes = pc.unique(links["node"])
    node, other = (
        pc.index_in(links[endpoint], nodes).fill_null(-1).to_numpy()
        for endpoint in ("node", "other")
    )
    weight = links["weight"].to_numpy()
    in_block = other >= 0
    residual = np.bincount(node, weight * links["anchor"].fill_null(0).to_numpy())
    # A block may hold only one of a link's two rows, so give each row half weight in both directions for symmetry.
    weight = np.r_[np.where(in_block, weight / 2, weight), weight[in_block] / 2]
    node, other = np.r_[node, other[in_block]], np.r_[other, node[in_block]]
    diagonal = np.bincount(node, weight)

    values = np.zeros(len(nodes))
    direction = np.zeros(len(nodes))
    squared_norm = np.inf
    for _ in range(_MAX_BLOCK_ITERATIONS):
        scaled_residual = residual / diagonal
        if np.abs(scaled_residual).max() <= _TOLERANCE / 100:
            break
        previous_squared_norm = squared_norm
        squared_norm = residual @ scaled_residual
        direction = scaled_residual + squared_norm / previous_squared_norm * direction
        matvec = diagonal * direction - np.bincount(
            node, weight * direction[other] * (other >= 0)
        )
        alpha = squared_norm / (direction @ matvec)
        values += alpha * direction
        residual -= alpha * matvec
    return pa.table({"node": nodes, "guess": values})
