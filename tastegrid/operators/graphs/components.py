"""Connected components by iterative graph contraction.

Each step assigns the nodes a pseudo-random priority. Every task computes the components of its local
edges, and every node merges into the lowest-priority-value node that any task connected it to. The graph
therefore shrinks geometrically regardless of its diameter (Lacki, Mirrokni and Wlodarczyk, "Connected
Components at Scale via Local Contractions", 2018). High-degree nodes only pass through aggregations
and skew-safe joins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit, min_by, xxhash64

from tastegrid.scale.blocks import map_blocks
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.scratch import materialize, materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in an undirected edge list (`source`, `target`).

    The component ID is an arbitrary node of that component. Self-loops are ignored, so a node with no
    other edge is omitted. `edges` should come from files, not from a shuffle: they are read twice, and
    a retried task must see them in the same order.
    """
    return _find_leaders(
        edges.select("source", "target").filter("source != target"), step=0
    ).toDF("node", "component")


def _find_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` to its `leader`, the representative node of its component."""
    local_leaders = map_blocks(
        edges.select(
            "*",
            *(
                xxhash64(lit(step), endpoint).alias(f"{endpoint}_priority")
                for endpoint in edges.columns
            ),
        ),
        _propose_leaders,
        edges.toDF("node", "leader").schema,
    )
    assignments, metrics = materialize_measured(
        local_leaders.groupBy("node").agg(
            min_by("leader", xxhash64(lit(step), "leader")).alias("leader"),
            (F.min("leader") != F.max("leader")).alias("disputed"),
        ),
        disputed=bool_or("disputed"),
    )
    assignments = assignments.drop("disputed")
    if not metrics["disputed"]:
        return assignments

    leaders = materialize(_remap_leaders(assignments, assignments))
    contracted = edges
    for endpoint in edges.columns:
        contracted = JoinKey(edges, endpoint).join(
            contracted, leaders.toDF(endpoint, f"{endpoint}_leader")
        )
    contracted = (
        contracted.filter("source_leader != target_leader")
        .selectExpr(
            "least(source_leader, target_leader) AS source",
            "greatest(source_leader, target_leader) AS target",
        )
        .distinct()
    )
    return materialize(
        _remap_leaders(leaders, _find_leaders(materialize(contracted), step + 1))
    )


def _remap_leaders(leaders: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    """Replace each leader with its own leader in `leader_mapping`, if it has one."""
    joined = lookup_join(
        leaders, leader_mapping.toDF("leader", "onward_leader"), "leader", "left"
    )
    return joined.select("node", coalesce("onward_leader", "leader").alias("leader"))


def _propose_leaders(edges: pa.Table) -> pa.Table:
    """Map each node in a block of edges to the node with the lowest priority value in its local component."""
    endpoints = pa.concat_arrays([*edges["source"].chunks, *edges["target"].chunks])
    order = np.argsort(
        np.concatenate([edges["source_priority"], edges["target_priority"]])
    )
    encoded = endpoints.take(order).dictionary_encode()
    node_indices = np.empty_like(order)
    node_indices[order] = encoded.indices
    leader = local_connected_components(
        *node_indices.reshape(2, -1), len(encoded.dictionary)
    )
    return pa.table(
        {"node": encoded.dictionary, "leader": encoded.dictionary.take(leader)}
    )


def local_connected_components(
    source: np.ndarray, target: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each zero-indexed node of an in-memory graph with the smallest node in its component."""
    leader = np.arange(node_count)
    while (source != target).any():
        np.minimum.at(leader, np.maximum(source, target), np.minimum(source, target))
        while (leader[leader] != leader).any():
            leader = leader[leader]
        source, target = leader[source], leader[target]
    return leader
