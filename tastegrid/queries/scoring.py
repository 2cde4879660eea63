"""Queries on scored sentences: ratings, intermediate steps of the scoring formula, and reports."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.aspects import explode_aspects
from tastegrid.operators.places.restaurants import filter_restaurants
from tastegrid.operators.reviews import deduplicate_reviews
from tastegrid.operators.scoring import debias, preferences, ratings, reports, weights
from tastegrid.operators.scoring.history import with_point_in_time_scores
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.queries.places import restaurant_locations
from tastegrid.sources.tables import read_input

_PAIR = ["user_id", "business_id"]


def _read_rated_sentences(
    spark: SparkSession, data_dir: str, dated: bool = False
) -> DataFrame:
    return ratings.rated_sentences(
        read_input(spark, data_dir, "scored_sentences"), dated=dated
    )


def _load_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix.of(_read_rated_sentences(spark, data_dir))


def _explode_aspects(
    rows: DataFrame, key: list[str], *metric_columns: str
) -> DataFrame:
    """Explode the per-aspect `metric_columns` into one row per key and aspect, dropping rows with nulls."""
    return rows.select(*key, explode_aspects(*metric_columns)).dropna()


def user_aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings as the mean sentence score per user, business and aspect."""
    return ratings.user_ratings(_read_rated_sentences(spark, data_dir))


def restaurant_aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's score per aspect, weighting all raters equally."""
    return ratings.business_ratings(user_aspect_scores(spark, data_dir))


def rating_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every aspect of each rated user-business pair, with the counts and means needed for scoring."""
    return reports.rating_grid(_load_rating_matrix(spark, data_dir)).drop("market")


def rating_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user, business and rating counts, and the sparsity of the rating matrix."""
    return reports.grid_coverage(_load_rating_matrix(spark, data_dir)).drop("market")


def user_concern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concern: how much a user cares about each aspect of a business they rated."""
    return _explode_aspects(
        weights.compute_concerns(_load_rating_matrix(spark, data_dir)), _PAIR, "concern"
    )


def rating_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each rating falls below the business's score."""
    return _explode_aspects(
        weights.rating_deltas(_load_rating_matrix(spark, data_dir)),
        _PAIR,
        "score",
        "business_score",
        "delta",
    )


def delta_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the deltas and fallback requirements over all users, per business and aspect."""
    return _explode_aspects(
        weights.delta_sums(_load_rating_matrix(spark, data_dir)),
        ["business_id"],
        "delta_sum",
        "fallback_sum",
    )


def user_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requirement: how demanding a user is on each aspect of a business they rated."""
    return _explode_aspects(
        weights.compute_requirements(_load_rating_matrix(spark, data_dir)),
        _PAIR,
        "requirement",
        "fallback",
    )


def aspect_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight (concern times requirement) per user, business and aspect, and each user's total."""
    matrix = _load_rating_matrix(spark, data_dir)
    pair_weights = weights.aspect_weights(matrix).drop("score", "business_score")
    exploded = _explode_aspects(
        weights.with_weight_sums(pair_weights, matrix), [*_PAIR, "weight_sum"], "weight"
    )
    return exploded.select(*_PAIR, "aspect", "weight", "weight_sum")


def preference_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one weight per user and aspect, which can be used to score restaurants the user has not visited."""
    user_weights = preferences.preference_weights(_load_rating_matrix(spark, data_dir))
    return _explode_aspects(
        user_weights, ["user_id"], "concern", "requirement", "weight"
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether personalized aspect weights predict later scores better than unweighted averages."""
    return preferences.evaluate_predictions(
        _read_rated_sentences(spark, data_dir, dated=True)
    )


def restaurant_aspect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's four aspect scores and its strongest and weakest aspects."""
    restaurants = filter_restaurants(read_input(spark, data_dir, "businesses"))
    return reports.aspect_profiles(restaurants, _load_rating_matrix(spark, data_dir))


def aspect_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five restaurants per aspect and location."""
    return reports.aspect_leaders(
        restaurant_locations(spark, data_dir), restaurant_aspect_scores(spark, data_dir)
    )


def monthly_aspect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly aspect scores for each business."""
    return reports.monthly_trend(_read_rated_sentences(spark, data_dir, dated=True))


def debiased_aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business aspect scores adjusted for rater bias and small sample sizes."""
    return debias.debiased_scores(user_aspect_scores(spark, data_dir))


def aspect_scores_at_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its business's four point-in-time aspect scores, as of just before it was posted."""
    reviews = read_input(spark, data_dir, "reviews").select(
        "review_id", *_PAIR, "stars", "posted_at"
    )
    return with_point_in_time_scores(
        deduplicate_reviews(reviews), _read_rated_sentences(spark, data_dir, dated=True)
    ).drop("posted_at")
