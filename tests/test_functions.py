from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tastegrid.functions import categories, dates, geometry, text
from tastegrid.functions.aspects import STORED_TOPIC_ASPECTS, AspectMapping
from tastegrid.functions.stars import STAR_SCALE, star_score
from tests.building import table


def apply(spark, column_fn, data_type, values):
    return [
        row[0]
        for row in table(spark, f"value {data_type}", zip(values))
        .select(column_fn(col("value")))
        .collect()
    ]


@pytest.mark.parametrize(
    ("low", "high"), [(-0.9, 0.9), (0.1, 2.8), (-1.0, 1.0), (0.0, 4.5)]
)
def test_star_scores_match_right_closed_bins(spark, low, high):
    values = np.arange(round(low * 10), round(high * 10) + 1) / 10
    scores = apply(
        spark, lambda value: star_score(value, lit(low), lit(high)), "double", values
    )
    assert scores == list(pd.cut(values, len(STAR_SCALE), labels=STAR_SCALE))


def test_star_score_handles_zero_width_range_and_null(spark):
    assert apply(
        spark,
        lambda value: star_score(value, lit(2.0), lit(2.0)),
        "double",
        [2.0, None],
    ) == [3.0, None]


def test_cuisines_are_distinct_trimmed_labels(spark):
    labels = [" Thai,Thai , ,Restaurants,thai", "Restaurants", None]
    assert apply(spark, categories.cuisines, "string", labels) == [
        ["Thai", "thai"],
        [],
        None,
    ]


def test_invalid_regex_patterns_become_null(spark):
    assert apply(
        spark, categories.valid_pattern, "string", ["^Pizza", "Thai(", "*"]
    ) == ["^Pizza", None, None]


def test_stored_topics_map_to_aspects(spark):
    aspects = apply(
        spark, STORED_TOPIC_ASPECTS.aspect_of, "int", [2, 4, 9, 5, -3, None]
    )
    assert aspects == ["food", "service", "price", "ambiance", "ambiance", None]


def test_mapping_rejects_unknown_aspect():
    with pytest.raises(ValueError, match="parking"):
        AspectMapping({1: "parking"})


def test_coordinate_labels_normalize_negative_zero(spark):
    labels = apply(
        spark,
        lambda value: geometry.coordinate_label(value, lit(-180.0)),
        "double",
        [-0.00004, 1.23456],
    )
    assert labels == ["0.0000,-180.0000", "1.2346,-180.0000"]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    assert apply(spark, dates.utc_date, "timestamp", timestamps) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


def test_extracts_document_words_and_terms_from_noun_lists(spark):
    noun_lists = [["Pizza", "12", None, "2nd\t24/7", "a", "crêpe"], [], None]
    expected_words = [["Pizza", "2nd", "24/7", "a", "crêpe"], [], []]
    assert (
        apply(spark, text.document_words, "array<string>", noun_lists) == expected_words
    )
    assert apply(spark, text.terms, "array<string>", noun_lists) == [
        ["pizza", "2nd", "24", "cr", "pe"],
        [],
        [],
    ]
