"""Tests that check reports on a small synthetic dataset against hand-computed results."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tastegrid.operators.learning.effects import fit_aspect_effects, review_opinions
from tastegrid.operators.places.restaurants import match_requested_markets
from tastegrid.operators.scoring.evaluation import evaluate_top_k_lists
from tastegrid.operators.scoring.history import with_point_in_time_scores
from tastegrid.queries import (
    learning,
    places,
    recommendations,
    scoring,
    text,
    topics,
    upkeep,
)
from tastegrid.sources.schemas import STREAM_SCHEMAS
from tastegrid.sources.tables import input_path
from tests.awkward_rows import NEW_YEAR
from tests.building import (
    LEXICON_SCHEMA,
    RATINGS_SCHEMA,
    STOP_WORDS_SCHEMA,
    TOPIC_TERMS_SCHEMA,
    table,
)
from tests.comparing import rows

DECEMBER = NEW_YEAR - timedelta(days=1)
FEBRUARY = NEW_YEAR + timedelta(days=31)
DATED_RATINGS_SCHEMA = f"{RATINGS_SCHEMA}, posted_at timestamp"

# The 100 filler restaurants have no cuisine and make the location dense enough to form a city cluster.
BUSINESSES = [
    *((f"filler{i}", "Restaurants", 36.0, -115.0) for i in range(100)),
    ("a", "Thai, Restaurants", 36.0, -115.0),
    ("b", "Thai, Pizza, Restaurants", 36.1, -115.0),
    ("far", "Thai, Restaurants", 0.0, 0.0),
    ("gym", "Gyms", 36.0, -115.0),
]
REVIEWS = [
    ("r1", "ann", "a", "Great soup. Awful waiter.", 3, DECEMBER),
    ("r1", "ann", "a", "Great soup. Awful waiter.", 3, DECEMBER),
    ("r2", "bob", "a", "Good soup. Not great soup", 5, DECEMBER),
    ("r3", None, "b", "Zingful zingful", 3, DECEMBER),
    ("r4", "ann", "gym", "zingful", 0, DECEMBER),
    ("r5", "ann", "b", "é..", 1, DECEMBER),
    ("r6", "ann", "gone", None, None, DECEMBER),
]
# Review s2 has one sentence before the NEW_YEAR cutoff and one after it.
SCORED_SENTENCES = [
    ("s1", 0, "ann", "a", 2, 4.0, DECEMBER),
    ("s2", 0, "bob", "b", 2, 2.0, DECEMBER),
    ("s2", 1, "bob", "b", 2, 5.0, FEBRUARY),
    ("s3", 0, "bob", "a", 2, 4.0, FEBRUARY),
]
WORD_POLARITIES = {"great": 1.0, "good": 0.5, "awful": -1.0}
TABLES = {
    "businesses": (
        "business_id string, categories string, latitude double, longitude double",
        BUSINESSES,
    ),
    "gazetteer": (
        "place_id long, state string, latitude double, longitude double",
        [(1, "Nevada", 36.0, -115.0)],
    ),
    "reviews": (STREAM_SCHEMAS["reviews"], REVIEWS),
    "scored_sentences": (STREAM_SCHEMAS["scored_sentences"], SCORED_SENTENCES),
    "recommendation_requests": (
        STREAM_SCHEMAS["recommendation_requests"],
        [
            (1, "bob", "Pizza", "Nevada", NEW_YEAR),
            (2, "ann", "Pizza", "Nevada", NEW_YEAR),
        ]
        * 2,
    ),
    "noun_sentences": (
        "review_id string, sentence_idx int, business_id string, nouns array<string>, score double",
        [
            ("n", 0, "a", ["soup", "Soup", "thing"], 4.0),
            ("n", 1, "a", ["soup", "rice"], 0.0),
            ("m", 0, "b", ["rice"], 2.0),
        ],
    ),
    "lexicon": (
        LEXICON_SCHEMA,
        [
            *(
                (word, "ADJ", word, polarity, 1.0, None)
                for word, polarity in WORD_POLARITIES.items()
            ),
            *((word, "NOUN", word, None, None, None) for word in ("soup", "waiter")),
            ("not", "ADV", "not", None, None, None),
        ],
    ),
    "stop_words": (STOP_WORDS_SCHEMA, [("thing", "vocabulary")]),
    "topic_terms": (TOPIC_TERMS_SCHEMA, [(2, "soup", 1.0), (3, "waiter", 1.0)]),
}

# Test cases as (query, filter condition applied to its result, expected rows).
EXPECTED = [
    (
        upkeep.validate_reviews,
        "review_id != 'r2'",
        [
            ("r1", 2, "ok"),
            ("r3", 1, "no_user"),
            ("r4", 1, "not_restaurant"),
            ("r5", 1, "no_text"),
            ("r6", 1, "unknown_business"),
        ],
    ),
    (
        text.star_bins,
        "sentence_count > 0 OR score = 1.5 AND cuisine = 'Thai'",
        [
            ("Pizza", 3.0, 1, 0.0, 0.0),
            ("Thai", 1.0, 1, -1.0, -1.0),
            ("Thai", 1.5, 0, None, None),
            *(
                ("Thai", 3 + 2 * polarity, 1, polarity, polarity)
                for polarity in (-0.5, 0.0, 0.5, 1.0)
            ),
        ],
    ),
    (text.sentiment_vs_stars, "true", [(3, 2, 3.0, 3.0, 2), (5, 1, 3.0, 3.0, 0)]),
    (
        text.noun_opinion_pairs,
        "true",
        [
            ("a", 1, "soup", "great", 2, 0.25),
            ("a", 2, "soup", "good", 1, 0.5),
            ("a", 3, "waiter", "awful", 1, -1.0),
        ],
    ),
    (
        text.aspect_evidence,
        "true",
        [
            ("a", "food", 3, 2, 1, "Great soup", " Not great soup"),
            ("a", "service", 1, 0, 1, None, " Awful waiter"),
        ],
    ),
    (text.lexicon_gaps, "true", [("zingful", "ADJ", 3, 2, 3.0)]),
    (
        topics.signature_nouns,
        "true",
        [
            ("a", 1, "soup", 2, 2 * math.log(3 / 2) + 2, 4.0),
            ("a", 2, "rice", 1, 1.0, None),
            ("b", 1, "rice", 1, 1.0, 2.0),
        ],
    ),
    (
        places.approx_geo_clusters,
        "business_id < 'fi'",
        [("a", 0, True), ("b", 0, True), ("far", -1, False)],
    ),
    (
        places.market_overview,
        "true",
        [("Nevada", "Pizza", 1, 2, 1, 2.0), ("Nevada", "Thai", 2, 4, 2, 3.0)],
    ),
    (places.requested_business_ids, "true", [("Pizza", "Nevada", "b")]),
    (
        scoring.aspect_leaders,
        "true",
        [
            ("Nevada", "food", 1, "a", 4.0, 2, 3.75),
            ("Nevada", "food", 2, "b", 3.5, 1, 3.75),
        ],
    ),
    (
        scoring.monthly_aspect_trend,
        "business_id = 'b'",
        [
            ("b", "food", date(2023, 12, 1), 1, 2.0, 2.0, None),
            ("b", "food", date(2024, 2, 1), 1, 5.0, 3.5, None),
        ],
    ),
    (
        scoring.evaluate_predictions,
        "true",
        [
            ("business_mean", 1, 0.0, 0.0),
            ("global_mean", 1, 1.0, 1.0),
            ("preference", 1, 0.0, 0.0),
        ],
    ),
    (recommendations.answer_requests, "true", [(1, 1, "b", 3.5, 3.0)]),
    # Bob's weights (concern * requirement) are 2 * 1/4 for business a and 3 * 2/7 for business b.
    (
        recommendations.explain_recommendations,
        "user_id = 'bob'",
        [
            ("bob", 1, "food", "b", 3.5, 3.5, 3.5 * 12 / 19),
            ("bob", 2, "food", "a", 4.0, 4.0, 4 * 7 / 19),
        ],
    ),
]


def write_example_dataset(spark, output_dir, **overrides):
    for name, (schema, default_rows) in TABLES.items():
        pq.write_table(
            table(spark, schema, overrides.get(name, default_rows)).toArrow(),
            input_path(output_dir, name),
        )
    return output_dir


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    return write_example_dataset(spark, str(tmp_path_factory.mktemp("town")))


@pytest.mark.parametrize(
    ("query", "condition", "expected"),
    EXPECTED,
    ids=[case[0].__name__ for case in EXPECTED],
)
def test_report_matches_hand_computed_rows(spark, town, query, condition, expected):
    assert rows(query(spark, town).filter(condition)) == [
        pytest.approx(row) for row in expected
    ]


def test_post_cutoff_sentences_do_not_leak_into_factorization_training(spark, town):
    # The training mean is 3, and the bias terms for Bob and business a cancel out.
    assert rows(learning.factorize_ratings(spark, town)) == [
        ("bob", "a", 4.0, False, pytest.approx(3, abs=0.01))
    ]


def test_refresh_reports_new_recommendations_and_rank_changes(spark, tmp_path):
    # With these rows, a scores (3 + 2) / 4 and b (3 + 0.75) / 3 for a user who rated both. Business ID breaks the tie.
    new_sentences = [
        ("s4", 0, "ann", "b", 2, 5.0, FEBRUARY),
        ("s5", 0, "cy", "a", 2, 1.0, FEBRUARY),
    ]
    dataset_dir = write_example_dataset(
        spark, str(tmp_path), scored_sentences=SCORED_SENTENCES + new_sentences
    )
    assert rows(recommendations.refresh_recommendations(spark, dataset_dir)) == [
        ("bob", "a", 2, 1, "moved"),
        ("bob", "b", 1, 2, "moved"),
        ("cy", "a", None, 1, "entered"),
        ("cy", "b", None, 2, "entered"),
    ]


def test_cuisine_matching_always_uses_regex_semantics(spark):
    categories = [
        "Thai, Bars",
        "Bars,Vietnamese,",
        "Pizza, Northern Italian",
        "Italy, Pizza",
    ]
    categories += ["American (New)", "American New"]
    matches = {
        "Thai|Vietnamese": [0, 1],
        "^Pizza": [2],
        "American (New)": [5],
        "Italian": [2],
        "italian": [],
        "Italian(": [],
        " Bars": [0],
        "Thai, B": [0],
        "z|Pizza": [2, 3],
        "Moon|": [0, 1, 2, 3, 4, 5],
    }
    restaurant_rows = [
        (location, *listing)
        for location in ("here", "there")
        for listing in enumerate(categories)
    ]
    restaurants = table(
        spark, "location string, business_id int, categories string", restaurant_rows
    )
    requests = table(
        spark,
        "cuisine string, location string",
        [(cuisine, "here") for cuisine in [*matches, None]],
    )
    expected = sorted(
        (cuisine, "here", business_id)
        for cuisine, ids in matches.items()
        for business_id in ids
    )
    assert rows(match_requested_markets(requests, restaurants)) == expected


def test_personalized_ranking_beats_average_and_popularity_baselines(spark):
    # Ann only reviews food. In the test period she likes two new businesses, only one of which is a candidate.
    candidates = {"tasty": (5.0, 2.0, 5), "kind": (3.0, 5.0, 5), "busy": (1.0, 1.0, 6)}
    sentences = [("ann", f"own{i}", "food", 3.0, DECEMBER) for i in range(5)]
    for business_id, (food_score, service_score, rater_count) in candidates.items():
        for aspect, score in (("food", food_score), ("service", service_score)):
            sentences += [
                (f"rater{i}", business_id, aspect, score, DECEMBER)
                for i in range(rater_count)
            ]
    holdout_scores = {"tasty": 5.0, "unheard of": 4.0, "kind": 3.0, "own0": 5.0}
    sentences += [
        ("ann", business_id, "food", score, FEBRUARY)
        for business_id, score in holdout_scores.items()
    ]

    actual = evaluate_top_k_lists(
        table(
            spark,
            DATED_RATINGS_SCHEMA,
            [*sentences, ("newcomer", "kind", "food", 5.0, FEBRUARY)],
        )
    )
    ideal_dcg = 1 + 1 / math.log2(3)
    ranks = {"average": 2, "popular": 3, "preference": 1}
    ndcg = {
        method: pytest.approx(1 / math.log2(rank + 1) / ideal_dcg)
        for method, rank in ranks.items()
    }
    assert rows(actual) == [
        (method, 1, 1, 3, 0.5, gain) for method, gain in ndcg.items()
    ]


def test_point_in_time_scores_apply_rating_updates_and_exclude_equal_timestamps(
    spark, fixed_partitions
):
    sentences = [
        ("ann", "a", "food", 5.0, DECEMBER),
        ("bob", "a", "food", 2.0, DECEMBER),
    ]
    sentences += [
        ("ann", "a", "food", 3.0, NEW_YEAR),
        ("ann", "a", "price", 1.0, NEW_YEAR),
    ]
    lookup_keys = [
        ("a", DECEMBER),
        ("a", NEW_YEAR),
        ("a", FEBRUARY),
        ("a", None),
        ("A", FEBRUARY),
        (None, FEBRUARY),
    ]
    lookups = table(
        spark,
        "id int, business_id string, at timestamp",
        [(i, *row) for i, row in enumerate(lookup_keys)],
    )
    actual = with_point_in_time_scores(
        lookups, table(spark, DATED_RATINGS_SCHEMA, sentences), instant="at"
    )
    no_scores = (0, None, None, None, None)
    expected = [
        no_scores,
        (2, 3.5, None, None, None),
        (2, 3.0, None, 1.0, None),
        no_scores,
        no_scores,
        no_scores,
    ]
    assert [row[3:] for row in rows(actual)] == expected
    assert with_point_in_time_scores(
        lookups.limit(0), table(spark, DATED_RATINGS_SCHEMA, []), instant="at"
    ).isEmpty()


def test_aspect_effects_are_regularized_and_zero_for_unmentioned_aspects(spark):
    # The two reviews differ by 4 stars and 2 units of polarity, so the regularized effect is 4 / (2 + 1).
    schema = "review_id string, business_id string, stars int, aspect string, polarity double"
    sentences = [
        ("good", "a", 5, "food", 1.0),
        ("good", "a", 5, None, -1.0),
        ("bad", "b", 1, "food", -1.0),
    ]
    sentences += [
        ("unrated", "a", 0, "food", 1.0),
        ("vague", "a", 1, None, 1.0),
        ("other", "gym", 1, "food", 1.0),
    ]
    cuisines = table(
        spark,
        "business_id string, cuisine string",
        [("a", "Thai"), ("b", "Thai"), ("b", "Pizza")],
    )
    pizza, thai = rows(
        fit_aspect_effects(review_opinions(table(spark, schema, sentences)), cuisines)
    )
    assert pizza == pytest.approx(("Pizza", 1, 1, 0, 0, 0, 0, 0), abs=1e-7)
    assert thai == pytest.approx(("Thai", 2, 3, 4 / 3, 0, 0, 0, 2 / 3))
    assert fit_aspect_effects(
        review_opinions(table(spark, schema, [])), cuisines
    ).isEmpty()
