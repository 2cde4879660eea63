import re

import numpy as np
import pytest

from tastegrid.llm import queries
from tastegrid.llm.neighbors import VantageIndex
from tastegrid.llm.vantage_tree import KnnSearch, VantageTree, build_tree_layout
from tests.building import table
from tests.comparing import rows, run_sql
from tests.llm.corpus import with_conflicting_columns
from tests.observing import executed_plans

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbors(vectors, query_ids, k):
    expected = []
    for query in sorted(query_ids):
        others = (
            other
            for other in vectors
            if other != query and len(vectors[other]) == len(vectors[query])
        )
        nearest = sorted(
            (np.linalg.norm(np.subtract(vectors[query], vectors[other])), other)
            for other in others
        )[:k]
        expected += [
            (query, rank, other, pytest.approx(distance))
            for rank, (distance, other) in enumerate(nearest, 1)
        ]
    return expected


def test_relaxed_search_reduces_comparisons_within_error_bound():
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(20, 8))[rng.integers(20, size=4000)] + rng.normal(
        0, 0.3, (4000, 8)
    )
    order, radii = build_tree_layout(vectors, leaf_size=16)
    tree = VantageTree(order, vectors[order], radii)
    query_ids = np.arange(0, 4000, 100)
    exact, relaxed = (
        KnnSearch(tree, vectors[query_ids], np.full(40, np.inf), 11, relaxation)
        for relaxation in (1, 1.5)
    )

    assert exact.ids[:, 1:].ravel().tolist() == [
        row[2] for row in brute_force_neighbors(dict(enumerate(vectors)), query_ids, 10)
    ]
    assert relaxed.compared < exact.compared < 0.25 * len(query_ids) * len(vectors)
    assert (relaxed.distances <= 1.5 * exact.distances).all()
    assert (
        np.mean(
            [
                np.isin(actual, expected)
                for actual, expected in zip(relaxed.ids, exact.ids, strict=True)
            ]
        )
        >= 0.9
    )


def test_exact_sharded_search_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(13)
    vectors = dict(
        enumerate(
            [
                *rng.integers(1, 6, (200, 3)).astype(float).tolist(),
                *[[2.0, 2.0, 2.0]] * 100,
            ]
        )
    )
    vectors |= {-7: [1.0, 2.0], 700: [1.0, 3.0], 707: [1.0]}
    invalid = [
        None,
        [],
        [0.0, 0.0, -0.0],
        [1.0, None, 1.0],
        [1.0, float("nan"), 1.0],
        [float("-inf"), 1.0, 1.0],
    ]
    edge_cases = [
        *enumerate(invalid, 1400),
        (None, [1.0, 1.0, 1.0]),
        (0, vectors[0]),
        (7, [9.0, 9.0, 9.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, [*vectors.items(), *edge_cases])
    )

    index = VantageIndex.build(embeddings_df, shard_rows=50, leaf_size=4)
    neighbors_df = index.search(
        embeddings_df.filter("vec_id % 7 = 0"), k=5, relaxation=1, block_rows=20
    )
    assert rows(neighbors_df) == brute_force_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 7 == 0], 5
    )


def test_multi_block_search_prunes_shards_without_shuffling_index(spark):
    rng = np.random.default_rng(14)
    points = (
        10 * rng.normal(size=(30, 4))[rng.integers(30, size=1500)]
        + rng.normal(size=(1500, 4))
    ).round(2)
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    index = VantageIndex.build(embeddings_df, shard_rows=60, leaf_size=8)
    with executed_plans(spark) as plans:
        actual = rows(
            index.search(
                embeddings_df.filter("vec_id % 10 = 0"), relaxation=1, block_rows=4
            )
        )
    assert actual == brute_force_neighbors(vectors, range(0, 1500, 10), 10)
    assert "tree#" in plans.text and not re.search(
        r"Exchange\nInput .*tree#", plans.text
    )
    assert 150 < plans.most_rows("Generate", "sequence") < 150 * index.trees.count() / 4


def test_empty_input_returns_no_neighbors(spark):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert VantageIndex.build(empty_df).search(empty_df).isEmpty()


def test_recall_on_sample_embeddings(spark, tiny_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in run_sql("FROM embeddings", tiny_dir).to_pylist()
    }
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbors(
            vectors, [key for key in vectors if key % 100 == 0], 10
        )
    }
    actual = rows(queries.nearest_embeddings(spark, tiny_dir), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
