from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tastegrid.functions.aspects import ASPECTS
from tastegrid.functions.stars import STAR_SCALE
from tastegrid.operators.scoring.debias import debiased_scores
from tastegrid.operators.scoring.discovery import recommend_unrated
from tastegrid.operators.scoring.history import with_point_in_time_scores
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.operators.scoring.preferences import preference_weights
from tastegrid.operators.scoring.ratings import rated_sentences, user_ratings
from tastegrid.operators.scoring.satisfaction import Recommender
from tastegrid.queries import recommendations, recommendations_sql, scoring, scoring_sql
from tastegrid.scale.joins import HOT_KEY_ROWS_SETTING
from tests.awkward_rows import NEW_YEAR
from tests.building import RATINGS_SCHEMA, table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    run_sql,
    to_pandas,
)
from tests.observing import executed_plans


def make_rating_matrix(spark, ratings):
    return RatingMatrix.of(table(spark, RATINGS_SCHEMA, ratings))


@pytest.fixture(scope="module")
def three_by_three(spark):
    ratings = [
        ("u1", "b1", "food", 4.5),
        ("u1", "b1", "service", 2.0),
        ("u1", "b2", "food", 3.0),
        ("u2", "b1", "food", 2.5),
        ("u2", "b3", "price", 4.0),
        ("u3", "b2", "food", 5.0),
        ("u3", "b2", "service", 4.0),
    ]
    return Recommender(make_rating_matrix(spark, ratings))


def test_recommendations_match_hand_computed_values(three_by_three):
    assert rows(three_by_three.recommend().drop("market")) == [
        ("u1", 1, "b2", 2.1875, 3.0),
        ("u1", 2, "b1", 1.09375, 2.0),
        ("u1", 3, "b3", 0.0, 1.0),
        ("u2", 1, "b3", 1.984251969, 3.0),
        ("u2", 2, "b1", 1.763779528, 2.5),
        ("u2", 3, "b2", 0.0, 1.0),
        ("u3", 1, "b2", 4.0, 5.0),
        ("u3", 2, "b1", 0.0, 1.0),
        ("u3", 3, "b3", 0.0, 1.0),
    ]


def test_wide_matrix_fills_unrated_pairs_with_one(three_by_three):
    wide = three_by_three.wide_matrix(["b1", "b3"])
    assert rows(wide, "user_id", "b1", "b3") == [
        ("u1", 2.0, 1.0),
        ("u2", 2.5, 3.0),
        ("u3", 1.0, 1.0),
    ]


def test_preference_weights_match_hand_computed_values(three_by_three):
    weights = dict(rows(preference_weights(three_by_three.matrix), "user_id", "weight"))
    assert weights["u1"] == pytest.approx([33 / 56, 1 / 2, 3 / 160, None])
    assert weights["u2"] == pytest.approx([4 / 7, 3 / 160, 3 / 8, None])


def test_single_rating_predicts_scale_midpoint(spark):
    result = Recommender(
        make_rating_matrix(spark, [("u", "b", "price", 4.5)])
    ).recommend()
    assert rows(result.drop("market")) == [("u", 1, "b", 4.5, 3.0)]


@pytest.mark.parametrize("filled", [0.1, 1.0])
def test_sparse_scoring_matches_dense_reference(spark, filled):
    rng = np.random.default_rng(5)
    scores = rng.choice(STAR_SCALE, (14, 12, 4)) * (rng.random((14, 12, 4)) < filled)
    is_rated = scores > 0
    assert is_rated.any(axis=(1, 2)).all() and is_rated.any(axis=(0, 2)).all()
    n_raters, n_visits, n_aspects = (
        np.ma.masked_equal(is_rated.sum(axis, keepdims=True), 0) for axis in range(3)
    )
    means = scores.sum(axis=0) / n_raters
    delta = np.ma.where(
        is_rated & (means > scores), (means - scores + 1) / means, 1 / means
    )
    weight = (
        (n_visits + 1) / n_aspects * 12 / (n_raters + 1) * delta.sum(axis=0) / n_visits
    )
    satisfaction = (
        ((weight * means).sum(axis=2) / weight.sum(axis=(1, 2))[:, None])
        .filled(0)
        .round(9)
    )
    predictions = np.reshape(
        pd.cut(satisfaction.ravel(), 9, labels=STAR_SCALE).tolist(), satisfaction.shape
    )
    expected = [
        (f"u{u:02d}", rank, f"b{b:02d}", satisfaction[u, b], predictions[u, b])
        for u in range(14)
        for rank, b in enumerate(
            np.argsort(-satisfaction[u], kind="stable")[:7], start=1
        )
    ]

    ratings = [
        (f"u{u:02d}", f"b{b:02d}", ASPECTS[a], scores[u, b, a])
        for u, b, a in np.argwhere(is_rated)
    ]
    result = Recommender(make_rating_matrix(spark, ratings)).recommend(7).drop("market")
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_recommendations_are_exact_when_all_initial_candidates_are_rated(spark):
    """All businesses tie, so each user must get the next two IDs after those they rated."""
    rating_counts = {
        "few": 1,
        "dozens": 40,
        "hundreds": 550,
        "all-but-one": 599,
        "all": 600,
    }
    ratings = [
        (user, f"b{b:03d}", "food", 5.0)
        for user, count in rating_counts.items()
        for b in range(count)
    ]
    result = recommend_unrated(make_rating_matrix(spark, ratings), k=2, min_raters=1)
    assert rows(result.drop("market")) == sorted(
        (user, rank, f"b{b:03d}", 5.0)
        for user, count in rating_counts.items()
        for rank, b in enumerate(range(count, 600)[:2], start=1)
    )


def test_approximate_recommendations_have_exact_scores_and_are_near_optimal(
    spark, data_dir
):
    result = to_pandas(recommendations.approx_recommend(spark, data_dir))
    all_pairs = to_pandas(run_sql(recommendations_sql.UNRATED_SATISFACTION, data_dir))
    exact = to_pandas(run_sql(recommendations_sql.RECOMMEND_BY_PREFERENCE, data_dir))
    assert_same_rows(
        result.drop(columns="rank"),
        all_pairs.merge(result[["user_id", "business_id"]].drop_duplicates()),
    )
    joined = exact.merge(result, on=["user_id", "rank"], how="outer")
    assert (joined.satisfaction_x - joined.satisfaction_y).between(-1e-9, 0.05).all()


def test_percentile_estimates_are_within_rank_error_bound(spark, data_dir):
    exact = np.sort(
        run_sql(recommendations_sql.SATISFACTION_SCORES, data_dir)["satisfaction"]
    )
    percentiles, estimates = np.array(
        rows(recommendations.approx_satisfaction_quantiles(spark, data_dir))
    ).T
    assert list(percentiles) == list(range(1, 100)) and (np.diff(estimates) >= 0).all()
    assert (
        estimates >= np.percentile(exact, percentiles - 0.1, method="lower") - 1e-9
    ).all()
    assert (
        estimates <= np.percentile(exact, percentiles + 0.1, method="higher") + 1e-9
    ).all()


def test_unrated_recommendations_match_brute_force_per_market(spark):
    """Cover businesses with missing aspects, many tied scores, and a user who has rated nearly every business."""
    rng = np.random.default_rng(13)
    dense_ratings = rng.choice(STAR_SCALE, (300, 80, 4)) * (
        rng.random((300, 80, 4)) < 0.005
    )
    dense_ratings[0, :76, 0] = 5
    ratings = [
        (f"u{u:03d}", f"b{b:02d}", ASPECTS[a], dense_ratings[u, b, a])
        for u, b, a in np.argwhere(dense_ratings)
    ]
    members = [(f"b{b:02d}", "all") for b in range(80)] + [
        (f"b{b:02d}", "odd") for b in range(1, 80, 2)
    ]
    matrix = RatingMatrix.per_market(
        table(spark, RATINGS_SCHEMA, ratings),
        table(spark, "business_id string, cuisine string", members),
    )

    rated_pairs = {rating[:2] for rating in ratings}
    businesses = rows(matrix.businesses, "cuisine", "business_id", "business_score")
    expected = []
    for cuisine, user, weights in rows(
        preference_weights(matrix), "cuisine", "user_id", "weight"
    ):
        satisfaction = {
            business: round(
                np.ma.average(
                    np.ma.masked_invalid(np.array(scores, float)), weights=weights
                ),
                9,
            )
            for market, business, scores in businesses
            if market == cuisine and (user, business) not in rated_pairs
        }
        top_k = sorted(
            satisfaction, key=lambda business: (-satisfaction[business], business)
        )[:5]
        expected += [
            (cuisine, user, rank, business, satisfaction[business])
            for rank, business in enumerate(top_k, 1)
        ]

    result = recommend_unrated(matrix, min_raters=1)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_sentences_are_deduplicated_regardless_of_review_length(spark):
    sentences = [
        ("r", index, "u", "b", 2, 1.0 + index % 2) for index in range(-300, 700)
    ]
    schema = "review_id string, sentence_idx int, user_id string, business_id string, topic int, score double"
    duplicated = table(
        spark, schema, sentences + sentences[::2] + sentences[:1] * 500
    ).repartition(5)
    assert rows(user_ratings(rated_sentences(duplicated))) == [
        ("u", "b", "food", 1000, 1.5)
    ]


def test_debiased_scores_match_closed_form_ridge_solution(spark, tiny_dir):
    ratings = to_pandas(run_sql(scoring_sql.USER_ASPECT_SCORES, tiny_dir))
    groups = ratings.groupby(["business_id", "aspect"])
    design = np.hstack(
        [pd.get_dummies(groups.ngroup()), pd.get_dummies(ratings.user_id)]
    ).astype(float)
    mean = ratings.score.mean()
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (ratings.score - mean),
    )
    expected = groups.score.agg(rater_count="size", raw_score="mean").reset_index()

    result = to_pandas(scoring.debiased_aspect_scores(spark, tiny_dir)).sort_values(
        ["business_id", "aspect"]
    )
    assert_same_rows(result.drop(columns="adjusted_score"), expected)
    np.testing.assert_allclose(
        result.adjusted_score, mean + biases[: len(expected)], rtol=1e-7
    )


def test_debiasing_leaves_equal_ratings_unchanged(spark):
    ratings = table(
        spark, RATINGS_SCHEMA, [("u", "b", "food", 4.0), ("v", "b", "food", 4.0)]
    )
    assert rows(debiased_scores(ratings)) == [("b", "food", 2, 4.0, 4.0)]


def test_point_in_time_scores_skip_range_partitioning_without_hot_keys(spark, data_dir):
    with executed_plans(spark) as plans:
        scored = scoring.aspect_scores_at_review_time(spark, data_dir)
        assert_matches_sql(scored, scoring_sql.ASPECT_SCORES_AT_REVIEW_TIME, data_dir)
    assert "rangepartitioning" not in plans.text
    assert len(plans.row_counts("Scan parquet")) == 5


def test_only_hot_keys_are_range_partitioned_and_scores_are_unchanged(
    spark, fixed_partitions
):
    # Synthetic ratings and point-in-time lookups, with duplicate rows and null business IDs, user IDs and timestamps.
    days = [None, *(NEW_YEAR + timedelta(days=day) for day in range(6))]
    users = [None, "ann", "bob", "cy", "di"]
    businesses = ["busy"] * 400 + ["quiet"] * 20
    ratings = [
        (users[i % 5], name, ASPECTS[i % 3], 1 + i % 8 / 2, days[i % 7])
        for i, name in enumerate(businesses)
    ]
    lookup_rows = [
        (name, day)
        for name in ["busy", "busy", "quiet", "unrated", *[None] * 10]
        for day in days
    ]
    sentences = table(spark, f"{RATINGS_SCHEMA}, posted_at timestamp", ratings)
    lookups = table(spark, "business_id string, posted_at timestamp", lookup_rows)
    baseline = rows(with_point_in_time_scores(lookups, sentences))

    spark.conf.set(HOT_KEY_ROWS_SETTING, "350")
    try:
        with executed_plans(spark) as plans:
            assert rows(with_point_in_time_scores(lookups, sentences)) == baseline
    finally:
        spark.conf.unset(HOT_KEY_ROWS_SETTING)
    assert plans.row_counts(
        "Exchange", "rangepartitioning", "shuffle records written"
    ) == [30, 30 + 14 + 70]
    assert len(baseline) == len(lookup_rows)
    assert all(
        row[2:] == (0, None, None, None, None)
        for row in baseline
        if row[0] in (None, "unrated") or not row[1]
    )
