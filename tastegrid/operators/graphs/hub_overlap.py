"""Top-k search for the businesses that best overlap each hub set, without enumerating all pairs.

The score is the squared number of shared hubs divided by the business's degree, which ranks candidates in the same
order as cosine similarity. Businesses are sorted so that similar ones are adjacent, then split into blocks. Each task
uses bitsets to compare one block with a bounded batch of query sets, and keeps only the top k per query.

Each query searches its own block first. Its k-th best score there is a lower bound, so it then searches only the
blocks whose upper bound reaches that score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_and,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tastegrid.scale.joins import lookup_join
from tastegrid.scale.running import with_exclusive_running_total
from tastegrid.scale.scratch import materialize

BLOCK_WEIGHT = 2**15

# A set's weight is its hub count plus this overhead for its row in a block's intersection count matrix.
_SET_OVERHEAD_WEIGHT = 32

# Number of most frequent hubs tracked in a block's summary bitmask.
_MASK_BITS = 64


def top_k_by_hub_overlap(
    links: DataFrame, candidates: DataFrame, k: int, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return a superset of the top `k` `candidates` for each hub set.

    `links` maps each hub set (`circle`) to its hubs (`user`). A candidate has the hubs of its own `circle`, plus
    `business`, `business_id` and `business_degree`. Only candidates with two or more `shared_users` qualify, and ties
    go to the smaller ID.
    """
    hub_sets = _build_hub_sets(links)
    members = candidates.join(hub_sets, "circle").withColumn(
        "others", col("business_degree") - size("hubs")
    )
    members = materialize(members.withColumn("band", floor(log2(col("others") + 1))))
    with_offsets = with_exclusive_running_total(
        members, "before", _hub_set_weight(), order=["band", "hubs", "business"]
    )
    members = materialize(
        with_offsets.withColumn("block", expr(f"before div {block_weight}"))
    )

    queries = hub_sets.join(
        members.groupBy("circle").agg(F.min("block").alias("home")), "circle"
    )
    initial_queries = materialize(
        queries.selectExpr("*", "home AS block", "0D AS floor")
    )
    initial_matches = materialize(
        _top_k_per_block(initial_queries, members, k, block_weight)
    )
    min_score = when(
        count("*") == k,
        F.min(_overlap_score(col("shared_users"), col("business_degree"))),
    )
    min_scores = initial_matches.groupBy("circle").agg(min_score.alias("floor"))
    queries = materialize(
        initial_queries.drop("block", "floor")
        .join(min_scores, "circle", "left")
        .fillna({"floor": 0})
    )
    remaining_queries = lookup_join(
        _find_candidate_blocks(queries, members), queries, "circle"
    )
    return initial_matches.union(
        _top_k_per_block(materialize(remaining_queries), members, k, block_weight)
    )


def _hub_set_weight() -> Column:
    return size("hubs") + _SET_OVERHEAD_WEIGHT


def _overlap_score(overlap: Column, degree: Column) -> Column:
    return overlap.cast("long") * overlap / degree


def _build_hub_sets(links: DataFrame) -> DataFrame:
    """Return each `circle` with two or more `hubs`, sorted rarest first, and a `mask` of the most frequent hubs."""
    hub_counts = materialize(links.groupBy("user").count())
    top_hubs = lit(
        [row.user for row in hub_counts.orderBy(desc("count"), "user").take(_MASK_BITS)]
    )
    ranked = lookup_join(links, hub_counts, "user").withColumn(
        "place", array_position(top_hubs, col("user")).cast("int")
    )
    mask = bit_or(expr("if(place > 0, shiftleft(1L, place - 1), 0L)")).alias("mask")
    sorted_hubs = sort_array(collect_list(struct("count", "user")))["user"].alias(
        "hubs"
    )
    return materialize(
        ranked.groupBy("circle").agg(sorted_hubs, mask).filter("size(hubs) >= 2")
    )


def _find_candidate_blocks(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Return the blocks, other than its own, where a `circle` may find a match reaching its minimum score (`floor`).

    Given the first hub that two sets share, their overlap is at most the query's suffix length from that hub. It also
    excludes any frequent hub missing from all block members with that first hub. A frequent hub that all of those
    members have but the query lacks only adds to the candidate's degree.
    """
    summaries = (
        members.select("block", "mask", "others", explode("hubs").alias("hub"))
        .groupBy("hub", "block")
        .agg(
            bit_or("mask").alias("in_any"),
            bit_and("mask").alias("in_all"),
            F.min("others").alias("others"),
        )
    )
    prefix_hubs = (
        queries.selectExpr(
            "circle",
            "home",
            "floor",
            "mask",
            "size(hubs) AS size",
            "posexplode(hubs) AS (place, hub)",
        )
        .withColumn("left_over", col("size") - col("place"))
        .filter("left_over >= greatest(floor, 2)")
    )
    max_overlap = expr("least(left_over, size - bit_count(mask & ~in_any))")
    max_score = _overlap_score(
        max_overlap, max_overlap + expr("others + bit_count(in_all & ~mask)")
    )
    feasible = lookup_join(prefix_hubs, materialize(summaries), "hub").filter(
        (max_overlap >= 2) & (max_score >= col("floor"))
    )
    return materialize(
        feasible.filter("block != home").select("circle", "block").distinct()
    )


def _top_k_per_block(
    queries: DataFrame, members: DataFrame, k: int, block_weight: int
) -> DataFrame:
    """Return the top `k` members scoring at least `floor` for each `circle` and `block` in `queries`."""
    business_columns = ["business_id", "business", "business_degree"]

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_queries, tile_members in (
            pair for batch in batches for pair in zip(*batch.columns, strict=True)
        ):
            (query_ids, min_scores, query_hubs), (*member_fields, member_hubs) = (
                tile_queries.values.flatten(),
                tile_members.values.flatten(),
            )
            overlap = _intersection_counts(query_hubs, member_hubs)
            scores = np.where(
                overlap >= 2, overlap**2 / member_fields[-1].to_numpy(), -1
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            rows, ranks = np.nonzero(
                np.take_along_axis(scores, top_indices, axis=1)
                >= min_scores.to_numpy()[:, None]
            )
            selected = top_indices[rows, ranks]
            columns = [
                query_ids.take(rows),
                *(column.take(selected) for column in member_fields),
                overlap[rows, selected],
            ]
            yield pa.record_batch(
                columns, names=["circle", *business_columns, "shared_users"]
            )

    bucket_counts = materialize(
        queries.groupBy("block").agg(
            ceil(F.sum(_hub_set_weight()) / block_weight).alias("parties")
        )
    )
    query_buckets = (
        lookup_join(queries, bucket_counts, "block")
        .groupBy("block", pmod(xxhash64("circle"), "parties").alias("party"))
        .agg(collect_list(struct("circle", "floor", "hubs")).alias("visitors"))
    )
    blocks = members.groupBy("block").agg(
        sort_array(collect_list(struct(*business_columns, "hubs"))).alias("hosts")
    )
    replicated_blocks = blocks.join(bucket_counts, "block").withColumn(
        "party", expr("explode(sequence(0, parties - 1))")
    )
    schema = "circle long, business_id string, business long, business_degree long, shared_users long"
    tiles = query_buckets.join(replicated_blocks.hint("merge"), ["block", "party"])
    return tiles.select("visitors", "hosts").mapInArrow(score_tiles, schema)


def _intersection_counts(left_lists: pa.Array, right_lists: pa.Array) -> np.ndarray:
    """Return the matrix of intersection sizes between `left_lists` and `right_lists`."""
    common_values = np.intersect1d(left_lists.flatten(), right_lists.flatten())
    counts = np.zeros((len(left_lists), len(right_lists)), np.int64)
    for left, right in zip(
        _to_bitsets(left_lists, common_values),
        _to_bitsets(right_lists, common_values),
        strict=True,
    ):
        counts += np.bitwise_count(left[:, None] & right)
    return counts


def _to_bitsets(lists: pa.Array, common_values: np.ndarray) -> np.ndarray:
    """Encode each list as a column of 64-bit words, with one bit per value in `common_values`."""
    values = lists.flatten().to_numpy()
    is_common = np.isin(values, common_values)
    words, bits = np.divmod(
        np.searchsorted(common_values, values[is_common]).astype(np.uint64),
        np.uint64(64),
    )
    list_indices = np.repeat(np.arange(len(lists)), lists.value_lengths())[is_common]
    bitsets = np.zeros((-(-len(common_values) // 64), len(lists)), np.uint64)
    np.bitwise_or.at(bitsets, (words, list_indices), np.uint64(1) << bits)
    return bitsets
