"""Exact top-k similar businesses by the cosine similarity of their user sets.

A self-join on user would be quadratic in the degree of the most active users. However, only pairs with at
least two shared users qualify, and every such pair lies on a 4-cycle. Each 4-cycle is enumerated from its
highest-degree node by traversing only lower-degree nodes, so the cost per link is the smaller of its two
endpoint degrees (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985).

A very high-degree user (a hub) would still complete a cycle for almost any pair. Hubs are therefore removed
from the graph, and businesses with the same set of hubs form a hub group (the `circle` column). Pairs that
qualify only through a hub are never fully enumerated; the best are selected per group. Pairs of groups are
not enumerated either: `hub_overlap` finds each group's top candidates using bitsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct, xxhash64

from tastegrid.functions.ties import round_for_comparison
from tastegrid.operators.graphs.hub_overlap import top_k_by_hub_overlap
from tastegrid.operators.graphs.visits import VisitGraph
from tastegrid.scale.joins import JoinKey, block_join, lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import materialize

HUB_DEGREE = 1000

# Sentinel user key for the posting list of all businesses. Real user keys are never negative.
_ALL_USERS = -1

_BUSINESS_PAIR = ["business", "other"]
_USER_PAIR = ["user", "other_user"]
_CIRCLE_PAIR = ["circle", "other_circle"]


def similar_businesses(
    visits: DataFrame, k: int = 5, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return the top `k` matches for each business among those that share at least two users with it."""
    graph = VisitGraph.of(visits, min_degree=2)
    pairs = materialize(candidate_pairs(graph, k, hub_degree))
    other_businesses = graph.businesses.selectExpr(
        "business AS other",
        "business_id AS similar_id",
        "business_degree AS other_degree",
    )
    matches = (
        JoinKey(pairs, "other")
        .join(lookup_join(pairs, graph.businesses, "business"), other_businesses)
        .withColumn(
            "similarity",
            expr("shared_users / sqrt(double(business_degree) * other_degree)"),
        )
    )
    top_matches = top_k(
        matches,
        ["business_id"],
        [round_for_comparison("similarity").desc(), "similar_id"],
        k,
    )
    return top_matches.select(
        "business_id", "rank", "similar_id", "shared_users", "similarity"
    )


def candidate_pairs(graph: VisitGraph, k: int, hub_degree: int) -> DataFrame:
    """Return (`business`, `other`) pairs that include each business's top `k`, with their `shared_users` count.

    The count can be an underestimate only for a pair that is outranked by `k` others.
    """
    is_hub = col("user_degree") >= hub_degree
    non_hub_links = graph.links.filter(~is_hub)
    hub_links = graph.links.filter(is_hub)
    non_hub_pairs = _pairs_on_cycles(non_hub_links)
    if hub_links.isEmpty():
        return non_hub_pairs
    hub_groups = _HubGroups(hub_links, graph.businesses)
    return (
        hub_groups.with_shared_hubs(non_hub_pairs)
        .unionByName(hub_groups.best_pairs(non_hub_links, k))
        .groupBy(*_BUSINESS_PAIR)
        .agg(F.max("shared_users").alias("shared_users"))
    )


def _pairs_on_cycles(links: DataFrame) -> DataFrame:
    """Return the (`business`, `other`) pairs with two or more `shared_users`, in both directions."""
    return (
        _low_degree_wedges(links)
        .unionByName(_high_degree_wedges(links))
        .groupBy("business", "other")
        .agg(count("*").alias("shared_users"))
        .filter("shared_users >= 2")
        .selectExpr(
            "stack(2, business, other, other, business) AS (business, other)",
            "shared_users",
        )
    )


def _low_degree_wedges(links: DataFrame) -> DataFrame:
    """Return one row per pair and shared user whose degree is at most that of the higher-degree `business`."""
    second_hop = links.selectExpr(
        "user", "business AS other", "business_degree AS other_degree"
    )
    return (
        lookup_join(second_hop, links.filter("user_degree <= business_degree"), "user")
        .filter("(other_degree, other) < (business_degree, business)")
        .select("business", "other")
    )


def _high_degree_wedges(links: DataFrame) -> DataFrame:
    """Return the rows that `_low_degree_wedges` omits, for pairs that lie on a 4-cycle."""
    second_hop = links.selectExpr(
        "business", "user AS other_user", "user_degree AS other_user_degree"
    )
    shared_businesses = materialize(
        lookup_join(
            second_hop, links.filter("business_degree < user_degree"), "business"
        ).filter("(other_user_degree, other_user) < (user_degree, user)")
    )
    other_businesses = shared_businesses.selectExpr(
        *_USER_PAIR, "business AS other", "business_degree AS other_degree"
    )
    unpivot_users = "stack(2, user, user_degree, other_user, other_user_degree) AS (witness, witness_degree)"
    return (
        block_join(shared_businesses, other_businesses, _USER_PAIR)
        .filter("(other_degree, other) < (business_degree, business)")
        .selectExpr("business", "business_degree", "other", unpivot_users)
        .filter("witness_degree > business_degree")
        .dropDuplicates(["business", "other", "witness"])
        .select("business", "other")
    )


class _HubGroups:
    """Businesses visited by hubs, grouped by a 128-bit hash of their hub set.

    A group's ID (`circle`) is its smallest `business` key.
    """

    def __init__(self, hub_links: DataFrame, businesses: DataFrame) -> None:
        digest = struct(
            *(bit_xor(xxhash64(lit(seed), "user")) for seed in range(2))
        ).alias("digest")
        digests = materialize(hub_links.groupBy("business").agg(digest))
        group_ids = digests.groupBy("digest").agg(F.min("business").alias("circle"))
        self._members = materialize(
            lookup_join(digests, group_ids, "digest")
            .join(businesses, "business")
            .drop("digest")
        )
        groups = self._members.filter("business = circle").select("circle")
        self._links = materialize(
            lookup_join(
                hub_links.selectExpr("business AS circle", "user"), groups, "circle"
            )
        )

    def with_shared_hubs(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's number of shared hubs to its `shared_users`."""
        for business_column, group_column in zip(
            _BUSINESS_PAIR, _CIRCLE_PAIR, strict=True
        ):
            group_lookup = self._members.select("business", "circle").toDF(
                business_column, group_column
            )
            pairs = materialize(
                lookup_join(pairs, group_lookup, business_column, "left")
            )
        shared_hub_counts = (
            lookup_join(
                pairs.select(*_CIRCLE_PAIR).dropna().distinct(), self._links, "circle"
            )
            .join(
                self._links.toDF("other_circle", "user"),
                ["other_circle", "user"],
                "semi",
            )
            .groupBy(*_CIRCLE_PAIR)
            .count()
        )
        with_counts = lookup_join(pairs, shared_hub_counts, _CIRCLE_PAIR, "left")
        return with_counts.selectExpr(
            *_BUSINESS_PAIR, "shared_users + coalesce(count, 0) AS shared_users"
        )

    def best_pairs(self, non_hub_links: DataFrame, k: int) -> DataFrame:
        """Find the pairs with at most one shared non-hub user that could reach the top `k` through shared hubs.

        Within one user's posting list of businesses, or the global list, a group's best candidates are those
        with the lowest degree. All businesses in a group rank candidates identically, so k + 1 candidates
        are enough for the whole group.
        """
        user_postings = lookup_join(
            non_hub_links.select("user", "business"), self._members, "business"
        )
        postings = materialize(
            user_postings.unionByName(self._members.withColumn("user", lit(_ALL_USERS)))
        )
        group_keys = ["user", "circle"]
        lowest_degree = materialize(
            top_k(postings, group_keys, ["business_degree", "business_id"], k + 1)
        )
        neighbours = self._neighbours_in_lists(
            lowest_degree.filter(f"rank = 1 AND user != {_ALL_USERS}").select(
                *group_keys
            )
        )
        user_matches = lowest_degree.withColumnRenamed("circle", "other_circle")
        user_matches = lookup_join(
            materialize(neighbours), user_matches, ["user", "other_circle"]
        )
        global_postings = lowest_degree.filter(f"user = {_ALL_USERS}").select(
            "circle", "business", "business_id", "business_degree"
        )
        global_matches = top_k_by_hub_overlap(self._links, global_postings, k + 1)
        candidates = global_matches.withColumn("user", lit(_ALL_USERS)).union(
            user_matches.select(*global_matches.columns, "user")
        )
        score = expr("shared_users * shared_users / business_degree")
        top_matches = top_k(
            candidates, group_keys, [score.desc(), "business_id"], k + 1
        )
        pairs = lookup_join(
            postings,
            top_matches.selectExpr(*group_keys, "business AS other", "shared_users"),
            group_keys,
        )
        return pairs.filter("business != other").select(*_BUSINESS_PAIR, "shared_users")

    def _neighbours_in_lists(self, user_groups: DataFrame) -> DataFrame:
        """Return the pairs of groups that share a hub within each non-hub user's posting list.

        These lists are short, which bounds the self-join. `shared_users` includes the non-hub user.
        """
        hubs = materialize(
            lookup_join(
                user_groups, self._links.selectExpr("circle", "user AS hub"), "circle"
            )
        )
        return (
            hubs.join(hubs.withColumnRenamed("circle", "other_circle"), ["user", "hub"])
            .groupBy("user", *_CIRCLE_PAIR)
            .agg((count("*") + 1).alias("shared_users"))
        )
