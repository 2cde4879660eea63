"""Queries that predict scores and recommend restaurants, from scored sentences or from raw reviews."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.places.restaurants import restaurant_cuisines
from tastegrid.operators.scoring.discovery import recommend_unrated
from tastegrid.operators.scoring.evaluation import evaluate_top_k_lists
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.operators.scoring.ratings import TRAINING_END, rated_sentences
from tastegrid.operators.scoring.satisfaction import Recommender
from tastegrid.plans import recommendation
from tastegrid.plans.end_to_end import RunInputs, run_end_to_end
from tastegrid.plans.updating import update_run
from tastegrid.queries.places import restaurant_locations
from tastegrid.scale.scratch import create_scratch_folder
from tastegrid.sources.tables import input_path, read_input, read_inputs, write_table

# Maximum amount by which an approximate recommendation's satisfaction may fall below the exact result.
SATISFACTION_TOLERANCE = 0.049


def _load_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix.of(
        rated_sentences(read_input(spark, data_dir, "scored_sentences"))
    )


def satisfaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute satisfaction and the corresponding predicted score for each rated user-business pair."""
    return (
        Recommender(_load_rating_matrix(spark, data_dir)).predictions().drop("market")
    )


def satisfaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted score matrix in sparse form, with one row per user."""
    return (
        Recommender(_load_rating_matrix(spark, data_dir))
        .compact_matrix()
        .drop("market")
    )


def approx_satisfaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate satisfaction percentiles to show the skew across score bins."""
    return (
        Recommender(_load_rating_matrix(spark, data_dir))
        .satisfaction_percentiles()
        .drop("market")
    )


def recommend_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job and return the stored top five restaurants for each user."""
    return recommendation.run_recommender(
        spark, input_path(data_dir, "scored_sentences"), create_scratch_folder(spark)
    )


def lookup_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job, then look up each requesting user's stored recommendations without rescoring."""
    output_dir = create_scratch_folder(spark)
    requests = read_input(spark, data_dir, "recommendation_requests")
    recommendation.run_recommender(
        spark, input_path(data_dir, "scored_sentences"), output_dir
    )
    return recommendation.look_up_lists(
        spark, f"{output_dir}/recommendations", requests
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributions of food, service, price and ambiance to each recommendation."""
    return Recommender(_load_rating_matrix(spark, data_dir)).explain().drop("market")


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each user's stored recommendations after adding ratings from 2024 onward."""
    sentences_path = input_path(data_dir, "scored_sentences")
    output_dir = create_scratch_folder(spark)
    recommendation.run_recommender(
        spark, sentences_path, output_dir, posted_before=TRAINING_END
    )
    return recommendation.refresh_recommendations(spark, sentences_path, output_dir)


def recommend_per_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five restaurants per cuisine, scoring each cuisine independently."""
    sentences, businesses = read_inputs(
        spark, data_dir, "scored_sentences", "businesses"
    )
    matrix = RatingMatrix.per_market(
        rated_sentences(sentences), restaurant_cuisines(businesses)
    )
    return Recommender(matrix).recommend()


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return the user's top five restaurants for the requested cuisine and location."""
    output_dir = create_scratch_folder(spark)
    write_table(restaurant_locations(spark, data_dir), f"{output_dir}/restaurants")
    return recommendation.answer_requests(
        spark,
        requests=input_path(data_dir, "recommendation_requests"),
        restaurants=f"{output_dir}/restaurants",
        sentences=input_path(data_dir, "scored_sentences"),
        output=output_dir,
    )


def recommend_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five unrated restaurants, ranked by the user's aspect preferences."""
    return recommend_unrated(_load_rating_matrix(spark, data_dir)).drop("market")


def approx_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top five unrated restaurants using much smaller candidate sets."""
    return recommend_unrated(
        _load_rating_matrix(spark, data_dir), tolerance=SATISFACTION_TOLERANCE
    ).drop("market")


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-five lists by preference, average rating and popularity against user likes from 2024 onward."""
    return evaluate_top_k_lists(
        rated_sentences(read_input(spark, data_dir, "scored_sentences"), dated=True)
    )


def recommend_from_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline with the stored topics, for the default cuisine and location."""
    return run_end_to_end(
        spark, RunInputs.in_folder(data_dir), create_scratch_folder(spark)
    )[-1].rows


def recommend_with_refitted_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline with topics refitted on the selected reviews and labelled using seed words."""
    return run_end_to_end(
        spark,
        RunInputs.in_folder(data_dir, refit_topics=True),
        create_scratch_folder(spark),
    )[-1].rows


def update_stored_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new listings and review changes to a stored run, and return its recommendations with previous ranks."""
    run_dir = create_scratch_folder(spark)
    old_recommendations = run_end_to_end(spark, RunInputs.in_folder(data_dir), run_dir)[
        -1
    ].rows
    feed_path, changes_path = (
        input_path(data_dir, name) for name in ("business_feed", "review_changes")
    )
    new_recommendations = update_run(spark, run_dir, feed_path, changes_path)[-1].rows
    old_ranks = old_recommendations.selectExpr(
        "user_id", "business_id", "rank AS old_rank"
    )
    return new_recommendations.join(
        old_ranks, ["user_id", "business_id"], "left"
    ).select(*new_recommendations.columns, "old_rank")
