from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tastegrid.operators.graphs.components import connected_components
from tastegrid.operators.graphs.core import k_core
from tastegrid.operators.graphs.harmonic import propagate_values
from tastegrid.operators.graphs.hub_overlap import top_k_by_hub_overlap
from tastegrid.operators.graphs.similar_businesses import (
    candidate_pairs,
    similar_businesses,
)
from tastegrid.operators.graphs.similar_users import similar_users
from tastegrid.operators.graphs.visits import VisitGraph
from tastegrid.queries import graphs, graphs_sql
from tests.building import VISITS_SCHEMA, table
from tests.comparing import assert_same_rows, rows, run_sql, to_pandas
from tests.observing import executed_plans


@pytest.fixture(scope="module")
def skewed_visits():
    """Return long-tailed visits with three high-degree users and one high-degree business."""
    rng = np.random.default_rng(6)
    visits = {
        (f"u{u}", f"b{b}") for u, b in (150 * rng.random((700, 2)) ** 2).astype(int)
    }
    visits |= {
        (f"busy{u}", f"b{b}")
        for u in range(3)
        for b in range(200)
        if rng.random() < 0.8
    }
    visits |= {(f"u{u}", "popular") for u in range(150) if rng.random() < 0.7}
    visits |= {
        (f"regular{u}", business)
        for u in range(30)
        for business in ("popular", f"own{u}")
    }
    return sorted(visits)


def group_pairs_by_first(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


@pytest.mark.parametrize("partitions", [1, 40])
def test_connected_components_of_long_path_star_and_pair(spark, partitions):
    path = np.random.default_rng(7).permutation(300).tolist()
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2001),
        (2001, 2000),
        (9, 9),
    ]
    actual = connected_components(
        table(spark, "source bigint, target bigint", edges).repartition(partitions)
    )
    components = group_pairs_by_first(rows(actual, "component", "node"))
    assert sorted(map(sorted, components.values())) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
    assert actual.count() == 502


def test_k_core_fully_prunes_long_chain(spark):
    biclique = [(f"u{u}", f"b{b}") for u in range(2) for b in range(2)]
    chain = [(f"u{i}", f"b{j}") for i in range(2, 60) for j in (i - 1, i)]
    assert rows(k_core(table(spark, VISITS_SCHEMA, biclique + chain), min_links=2)) == [
        (*edge, 2, 2) for edge in biclique
    ]


def test_k_core_prunes_shuffled_chain_and_keeps_ring(spark, small_blocks):
    ring = [
        (f"ring{u}", f"ring{(u + step) % 100}") for u in range(100) for step in range(3)
    ]
    chain = [(f"u{u}", f"b{u + step}") for u in range(1000) for step in range(3)]
    shuffled_edges = np.random.default_rng(10).permutation(ring + chain).tolist()
    assert rows(k_core(table(spark, VISITS_SCHEMA, shuffled_edges))) == [
        (*edge, 3, 3) for edge in sorted(ring)
    ]


def test_propagation_across_blocks_matches_direct_solution(spark, small_blocks):
    rng = np.random.default_rng(11)
    weights = np.triu(rng.integers(0, 3, (14, 14)), 1)
    weights += weights.T
    anchors = rng.uniform(-1, 1, 14)
    edges = [(a, b, weights[a, b], None) for a, b in np.argwhere(weights)]
    edges += [(node, 100 + node, 9, anchor) for node, anchor in enumerate(anchors)]
    unanchored_edges = [(50, 51, 1, None), (51, 50, 1, None)]
    totals = weights.sum(axis=1) + 9
    expected = {
        "node": range(14),
        "weight": totals,
        "value": np.linalg.solve(np.diag(totals) - weights, 9 * anchors),
    }

    actual = propagate_values(
        table(
            spark,
            "node int, other int, weight bigint, anchor double",
            edges + unanchored_edges,
        )
    )
    assert_same_rows(actual, pd.DataFrame(expected))


def test_k_core_can_be_empty(spark):
    assert k_core(
        table(spark, VISITS_SCHEMA, [("u", "a"), ("u", "b"), ("u", "c")])
    ).isEmpty()


@pytest.mark.parametrize("hub_degree", [2, 100, 10_000])
def test_similar_businesses_match_brute_force(spark, skewed_visits, hub_degree):
    users_by_business = group_pairs_by_first(
        (business, user) for user, business in skewed_visits
    )
    expected = []
    for business, users in users_by_business.items():
        overlap = {
            other: len(users & other_users)
            for other, other_users in users_by_business.items()
            if other != business
        }
        cosine = {
            other: n / np.sqrt(len(users) * len(users_by_business[other]))
            for other, n in overlap.items()
            if n >= 2
        }
        top_k = sorted(cosine, key=lambda other: (-round(cosine[other], 9), other))[:3]
        expected += [
            (business, rank, other, overlap[other], cosine[other])
            for rank, other in enumerate(top_k, start=1)
        ]

    actual = similar_businesses(
        table(spark, VISITS_SCHEMA, skewed_visits), k=3, hub_degree=hub_degree
    )
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


@pytest.mark.parametrize("crowded_degree", [2, 20])
def test_similar_users_returns_all_valid_matches_up_to_k(
    spark, skewed_visits, crowded_degree
):
    visited = {
        user: businesses
        for user, businesses in group_pairs_by_first(skewed_visits).items()
        if len(businesses) >= 2
    }
    jaccard = {
        (a, b): len(visited[a] & visited[b]) / len(visited[a] | visited[b])
        for a, b in permutations(visited, 2)
    }
    match_counts = Counter(
        a for (a, _), similarity in jaccard.items() if similarity >= 0.3
    )

    actual = rows(
        similar_users(
            table(spark, VISITS_SCHEMA, skewed_visits),
            k=2,
            crowded_degree=crowded_degree,
        )
    )
    assert len(set(actual)) == len(actual)
    assert all(similarity == jaccard[a, b] >= 0.3 for a, b, similarity in actual)
    assert Counter(row[0] for row in actual) == {
        user: min(2, count) for user, count in match_counts.items()
    }


def test_similar_users_agree_with_sql_on_sample_reviews(spark, data_dir):
    matches = to_pandas(run_sql(graphs_sql.ALL_SIMILAR_USERS, data_dir))
    actual = to_pandas(graphs.approx_similar_users(spark, data_dir))
    assert len(actual.drop_duplicates().merge(matches)) == len(actual)
    assert (
        actual.user_id.value_counts().to_dict()
        == matches.user_id.value_counts().clip(upper=5).to_dict()
    )


@pytest.mark.parametrize("user_count", [10, 100])
def test_candidates_per_business_stay_bounded_with_hub_users(spark, user_count):
    edge_ids = spark.range(4000 * user_count)
    visits = edge_ids.selectExpr(
        "'u' || id DIV 4000 AS user_id", "'b' || id % 4000 AS business_id"
    )
    candidates = to_pandas(
        candidate_pairs(VisitGraph.of(visits, min_degree=2), k=5, hub_degree=1000)
    )
    assert 5 * 4000 <= len(candidates) <= 6 * 4000 and set(candidates.shared_users) == {
        user_count
    }


def random_visit_matrix(user_count, business_count):
    return np.random.default_rng(12).random((business_count, user_count)) < 0.5


def test_dense_random_visits_do_not_materialize_all_pairs(spark):
    visit_matrix = random_visit_matrix(20, 4_000)
    visits = table(
        spark,
        VISITS_SCHEMA,
        [
            (f"u{user}", f"b{business:04}")
            for business, user in np.argwhere(visit_matrix)
        ],
    )
    with executed_plans(spark) as plans:
        actual = rows(similar_businesses(visits), "business_id", "rank", "similar_id")
    assert max(map(plans.most_rows, ("Join", "Generate", "MapInArrow"))) < 50 * 4_000

    overlap = visit_matrix.astype(float) @ visit_matrix.T
    cosine = overlap / np.sqrt(
        np.outer(overlap.diagonal(), overlap.diagonal())
    ) - 2 * np.eye(4_000)
    top_k = np.argsort(-cosine.round(9), axis=1, kind="stable")[:, :5]
    assert actual == [
        (f"b{business:04}", rank + 1, f"b{other:04}")
        for (business, rank), other in np.ndenumerate(top_k)
    ]


@pytest.mark.parametrize(("hub_count", "most_visited_share"), [(11, 0.6), (70, 1)])
def test_block_pruning_preserves_top_k_neighbors(spark, hub_count, most_visited_share):
    hub_sets = np.unique(random_visit_matrix(hub_count, 1_000), axis=0)
    degrees = hub_sets.sum(axis=1) + np.arange(len(hub_sets)) % 5 // 3
    edges = table(spark, "circle long, user long", np.argwhere(hub_sets))
    candidate_rows = [(i, i, f"b{i:04}", degree) for i, degree in enumerate(degrees)]
    candidates = table(
        spark,
        "circle long, business long, business_id string, business_degree long",
        candidate_rows,
    )
    with executed_plans(spark) as plans:
        actual = set(
            rows(
                top_k_by_hub_overlap(edges, candidates, k=3, block_weight=600),
                "circle",
                "business",
                "shared_users",
            )
        )
    block_count = (hub_sets.sum() + 32 * len(hub_sets)) / 600
    assert (
        plans.most_rows("Scan parquet", "floor")
        < most_visited_share * len(hub_sets) * block_count
    )

    overlap = hub_sets.astype(int) @ hub_sets.T
    top_k = np.argsort(
        -np.where(overlap >= 2, overlap**2 / degrees, 0), axis=1, kind="stable"
    )[:, :3]
    expected = {
        (hub_set_id, other, overlap[hub_set_id, other])
        for (hub_set_id, _), other in np.ndenumerate(top_k)
    }
    assert {pair for pair in expected if pair[2] >= 2} <= actual
