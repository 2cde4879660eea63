"""Tests for the ML models, evaluated on held-out data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tastegrid.functions.aspects import ASPECTS
from tastegrid.operators.learning.aspects import fit_aspect_classifier
from tastegrid.operators.learning.segments import segment_users
from tastegrid.operators.learning.stars import fit_star_model
from tastegrid.operators.learning.tastes import fit_latent_factors
from tastegrid.queries import learning
from tastegrid.queries.scoring_sql import RATED_SENTENCES
from tastegrid.scale.convergence import NotConvergedError
from tests.awkward_rows import NEW_YEAR
from tests.building import RATINGS_SCHEMA, VISITS_SCHEMA, table
from tests.comparing import assert_same_rows, rows, run_sql, to_pandas

USER_BUSINESS_KEY = ["user_id", "business_id"]


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_latent_factors_beat_mean_baseline_on_unseen_pairs(spark, data_dir):
    sentences = to_pandas(run_sql(RATED_SENTENCES, data_dir))
    training = (
        sentences[sentences.posted_at < NEW_YEAR]
        .groupby(USER_BUSINESS_KEY)
        .score.mean()
    )
    expected = (
        sentences.groupby(USER_BUSINESS_KEY)
        .score.mean()
        .drop(training.index)
        .rename("actual")
        .reset_index()
    )
    known = training.reset_index()
    expected["cold"] = ~(
        expected.user_id.isin(known.user_id)
        & expected.business_id.isin(known.business_id)
    )

    predictions = to_pandas(learning.factorize_ratings(spark, data_dir))
    assert_same_rows(predictions.drop(columns="predicted"), expected)
    assert predictions.predicted.between(1, 5).all()
    warm_start = predictions[~predictions.cold]
    assert rmse(warm_start.predicted - warm_start.actual) < 0.95 * rmse(
        training.mean() - warm_start.actual
    )


def test_latent_factors_capture_interactions_beyond_bias_terms(spark):
    """Two user groups prefer opposite halves of the businesses, so all user and business means are equal."""
    rng = np.random.default_rng(8)
    scores = {
        (f"u{u}", f"b{b}"): 5.0 if (u + b) % 2 else 1.0
        for u in range(60)
        for b in range(60)
    }
    held_out = {pair for pair in scores if rng.random() < 0.3}
    training = [
        (*pair, score) for pair, score in scores.items() if pair not in held_out
    ]
    predictions = fit_latent_factors(
        table(spark, f"{VISITS_SCHEMA}, score double", training)
    ).predict(table(spark, VISITS_SCHEMA, held_out))
    assert (
        rmse(
            [
                score - scores[user, business]
                for user, business, _, score in rows(predictions)
            ]
        )
        < 0.5
    )


def test_star_model_beats_mean_baseline(spark, data_dir):
    reviews = to_pandas(
        run_sql("SELECT DISTINCT * FROM reviews WHERE text IS NOT NULL", data_dir)
    )
    is_held_out = reviews.posted_at >= NEW_YEAR
    predictions = to_pandas(learning.predict_review_stars(spark, data_dir))
    assert_same_rows(
        predictions[["review_id", "stars"]],
        reviews.loc[is_held_out, ["review_id", "stars"]],
    )
    assert predictions.predicted.between(1, 5).all()
    labelled = predictions[predictions.stars.between(1, 5)]
    training_mean = reviews.stars[~is_held_out & reviews.stars.between(1, 5)].mean()
    assert rmse(labelled.predicted - labelled.stars) < 0.85 * rmse(
        training_mean - labelled.stars
    )


def test_saved_star_model_scores_unseen_text_and_handles_negation(spark, tmp_path):
    # Synthetic reviews.
    examples = [
        ("good food", 5),
        ("not good food", 1),
        ("bad food", 1),
        ("not bad food", 5),
        ("", 3),
        (None, 5),
    ]
    fit_star_model(table(spark, "text string, stars int", examples * 20)).save(
        f"{tmp_path}/model"
    )
    unseen = table(spark, "text string", [("NOT bad at all",), ("Not good!",), ("🍕",)])
    predictions = dict(
        rows(
            PipelineModel.load(f"{tmp_path}/model").transform(unseen),
            "text",
            "predicted",
        )
    )
    assert (
        1
        <= predictions["Not good!"]
        < predictions["🍕"]
        < predictions["NOT bad at all"]
        <= 5
    )


def test_star_model_predicts_midpoint_without_valid_labels(spark):
    reviews = table(spark, "text string, stars int", [("fine", None), ("", 0)])
    assert rows(fit_star_model(reviews).transform(reviews), "predicted") == [
        (3.0,),
        (3.0,),
    ]


def test_aspect_classifier_beats_majority_class_baseline(spark, data_dir):
    labels = to_pandas(
        run_sql(
            "SELECT DISTINCT review_id, sentence_idx, aspect_label FROM noun_sentences",
            data_dir,
        )
    )
    predictions = to_pandas(learning.classify_aspects(spark, data_dir)).merge(labels)
    assert len(predictions) == len(labels) and predictions.aspect.isin(ASPECTS).all()
    assert (
        (predictions.split == "unlabelled") == ~predictions.aspect_label.isin(ASPECTS)
    ).all()
    test_df = predictions[predictions.split == "test"]
    assert (test_df.sentence_idx == 0).all()
    assert (
        test_df.aspect == test_df.aspect_label
    ).mean() > 0.3 + test_df.aspect_label.value_counts(normalize=True).max()


def test_aspect_classifier_predicts_majority_class_without_terms(spark):
    labelled = table(
        spark,
        "terms array<string>, aspect_label string",
        [([], "price"), ([], "price"), ([], "food")],
    )
    assert set(rows(fit_aspect_classifier(labelled).transform(labelled), "aspect")) == {
        ("price",)
    }


def test_segments_have_lower_inertia_than_grouping_by_top_aspect(spark, data_dir):
    result = (
        to_pandas(learning.taste_segments(spark, data_dir))
        .set_index("user_id")
        .sort_index()
    )
    shares = result.drop(columns="segment").sort_index(axis=1)
    sentences = to_pandas(run_sql(RATED_SENTENCES, data_dir))
    np.testing.assert_allclose(
        shares,
        sentences.groupby("user_id").aspect.value_counts(True).unstack(fill_value=0),
    )

    def compute_inertia(groups):
        return (
            ((shares - shares.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    assert set(result.segment) == set(range(5))
    assert (result.groupby(list(shares.columns)).segment.nunique() == 1).all()
    assert compute_inertia(result.segment) < 0.9 * compute_inertia(
        shares.idxmax(axis=1)
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    sentences = table(
        spark,
        RATINGS_SCHEMA,
        [("a", "b", "food", 3.0), ("b", "b", "food", 1.0), ("c", "b", "price", 3.0)],
    )
    segments = dict(rows(segment_users(sentences), "user_id", "segment"))
    assert segments["a"] == segments["b"] != segments["c"]


def test_aspect_classifier_uses_rare_terms_in_large_vocabulary(spark):
    common = spark.range(120_000).selectExpr(
        "array('t' || id DIV 2) AS terms", "'food' AS aspect_label"
    )
    labelled = common.union(common.selectExpr("terms", "'service'")).union(
        common.selectExpr("terms", "'price'")
    )
    rare = table(
        spark,
        "terms array<string>, aspect_label string",
        [(["soup"], "food"), (["tip"], "price")],
    )
    predictions = fit_aspect_classifier(labelled.union(rare)).transform(rare)
    assert rows(predictions, "terms", "aspect") == [
        (["soup"], "food"),
        (["tip"], "price"),
    ]


def test_fit_raises_when_not_converged_within_iteration_limit(spark):
    # Synthetic reviews and ratings.
    reviews = table(
        spark,
        "text string, stars int",
        [("good food", 5), ("not good food", 1), ("bad", 2)],
    )
    ratings = table(
        spark, RATINGS_SCHEMA, [("a", "b", "food", 5.0), ("c", "b", "price", 1.0)]
    )
    with pytest.raises(NotConvergedError):
        fit_star_model(reviews, max_steps=1)
    with pytest.raises(NotConvergedError):
        fit_latent_factors(ratings, max_sweeps=1)
    with pytest.raises(NotConvergedError):
        segment_users(ratings, max_steps=1)
