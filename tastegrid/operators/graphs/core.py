"""The k-core of the bipartite user-business graph."""

import logging
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from tastegrid.operators.graphs.components import connected_components
from tastegrid.operators.graphs.visits import degrees
from tastegrid.scale.blocks import map_blocks
from tastegrid.scale.joins import JoinKey
from tastegrid.scale.scratch import materialize, materialize_with_count, release

_SIDES = ["user", "business"]

# Peeling that takes this many passes may be following a long chain, removing only one link per pass.
_PASSES_PER_CHAIN_SEARCH = 8

logger = logging.getLogger(__name__)


def k_core(visits: DataFrame, min_links: int = 3) -> DataFrame:
    """Filter distinct `visits` to the largest subgraph in which every node has at least `min_links` links.

    Each pass recomputes degrees over the remaining links and removes nodes below the threshold, until a
    pass removes nothing. Each task also cascades removals within its own block to reduce the number of passes.
    """
    links, link_count = materialize_with_count(visits)
    join_keys = {side: JoinKey(links, f"{side}_id") for side in _SIDES}
    for pass_number in count(1):
        with_degrees = links.select("user_id", "business_id")
        for side, join_key in join_keys.items():
            with_degrees = join_key.join(with_degrees, degrees(links, side))
        if pass_number % _PASSES_PER_CHAIN_SEARCH == 0:
            with_degrees = _prune_cascading_chains(
                materialize(with_degrees), min_links, join_keys["user"]
            )
        remaining, remaining_count = materialize_with_count(
            map_blocks(
                with_degrees, partial(_peel_block, min_links), with_degrees.schema
            )
        )
        logger.info(
            "core pass %d: %d of %d links remain",
            pass_number,
            remaining_count,
            link_count,
        )
        if remaining_count == link_count:
            break
        # Keep the first table, since hot key detection reads from it.
        if pass_number > 1:
            release(links)
        links, link_count = remaining, remaining_count
    return remaining.select("user_id", "business_id", "user_degree", "business_degree")


def _prune_cascading_chains(
    links: DataFrame, min_links: int, user_key: JoinKey
) -> DataFrame:
    """Drop users connected to a below-threshold node through nodes with exactly `min_links` links.

    Peeling would eventually remove all of them. Below-threshold nodes are merged into the sentinel node ''.
    """
    low_degree_edges = links.filter(
        greatest("user_degree", "business_degree") <= min_links
    ).selectExpr(
        f"if(user_degree < {min_links}, '', 'u' || user_id) AS source",
        f"if(business_degree < {min_links}, '', 'b' || business_id) AS target",
    )
    components = connected_components(low_degree_edges)
    sentinel_component = components.filter("node = ''").select("component").scalar()
    users_to_drop = components.filter(
        (col("component") == sentinel_component) & col("node").startswith("u")
    )
    return user_key.join(
        links, users_to_drop.selectExpr("substring(node, 2) AS user_id"), "anti"
    )


def _peel_block(min_links: int, links: pa.Table) -> pa.Table:
    """Iteratively remove the links of nodes whose degree falls below `min_links` within one block.

    Removals in other blocks are not visible, so degrees are upper bounds and no link is removed incorrectly.
    """
    node_indices = [
        links[f"{side}_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        for side in _SIDES
    ]
    excess_degrees = [links[f"{side}_degree"].to_numpy() - min_links for side in _SIDES]
    removed = np.zeros(len(links), dtype=bool)
    previous_removed_count = -1
    while removed.sum() > previous_removed_count:
        previous_removed_count = removed.sum()
        for node, excess_degree in zip(node_indices, excess_degrees):
            removed |= np.bincount(node, removed)[node] > excess_degree
    return links.filter(~removed)
