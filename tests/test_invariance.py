"""Tests that results are invariant to row order, file layout and duplicates, and that empty input is handled."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tastegrid.queries import graphs, places, recommendations, scoring, text, topics
from tastegrid.sources.tables import input_path
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.comparing import assert_same_rows, rows

TABLES_WITH_DUPLICATES = [
    "reviews",
    "review_changes",
    "noun_sentences",
    "scored_sentences",
    "stop_words",
]


@pytest.fixture(scope="module")
def scrambled_dir(tiny_dir, tmp_path_factory):
    """Shuffle each table across three files. Where duplicates are allowed, one row fills a third of the table."""
    output_dir = str(tmp_path_factory.mktemp("scrambled"))
    rng = np.random.default_rng(12)
    for name in EDGE_CASE_ROWS:
        sample = pq.read_table(input_path(tiny_dir, name))
        duplicate_indices = (
            [0] * (len(sample) // 2) if name in TABLES_WITH_DUPLICATES else []
        )
        row_order = rng.permutation([*range(len(sample)), *duplicate_indices])
        Path(input_path(output_dir, name)).mkdir()
        for file_index, row_indices in enumerate(np.array_split(row_order, 3)):
            pq.write_table(
                sample.take(row_indices),
                f"{input_path(output_dir, name)}/{file_index}.parquet",
            )
    return output_dir


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in EDGE_CASE_ROWS:
        pq.write_table(
            pq.read_schema(input_path(tiny_dir, name)).empty_table(),
            input_path(output_dir, name),
        )
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        places.geo_clusters,
        text.refresh_sentence_scores,
        topics.assign_aspects,
        recommendations.recommend_restaurants,
    ],
)
def test_results_are_invariant_to_row_order_file_layout_and_duplicates(
    spark, tiny_dir, scrambled_dir, query
):
    assert_same_rows(query(spark, scrambled_dir), query(spark, tiny_dir))


@pytest.mark.parametrize(
    "query",
    [
        places.nearest_restaurants,
        text.spread_polarity,
        text.approx_frequent_nouns,
        topics.frequent_noun_sets,
        graphs.well_rated_core,
        recommendations.recommend_by_preference,
        recommendations.recommend_restaurants,
        topics.assign_aspects,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_evaluation_returns_null_metrics_for_empty_test_set(spark, empty_dir):
    methods = ["business_mean", "global_mean", "preference"]
    assert rows(scoring.evaluate_predictions(spark, empty_dir)) == [
        (method, 0, None, None) for method in methods
    ]
