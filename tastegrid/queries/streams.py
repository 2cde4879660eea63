"""Queries that replay whole tables through the streaming jobs and return what those stored."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.scale.scratch import create_scratch_folder
from tastegrid.streaming.alerts import ComplaintAlerts
from tastegrid.streaming.jobs import run_replay
from tastegrid.streaming.review_totals import ReviewTotals
from tastegrid.streaming.reviews import CuisineFeeds, RequestFollowUps, SentenceOpinions
from tastegrid.streaming.scores import BusinessScores, RollingCuisineScores


def stream_cuisine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming reviews and route them to one feed per cuisine."""
    feeds = run_replay(CuisineFeeds(spark, create_scratch_folder(spark)), data_dir)
    return feeds.select("cuisine", "review_id", "user_id", "business_id", "posted_at")


def stream_sentence_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incoming reviews into sentences and assign each an aspect, polarity and score."""
    return run_replay(SentenceOpinions(spark, create_scratch_folder(spark)), data_dir)


def stream_request_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the reviews posted by the same user in the following week."""
    return run_replay(RequestFollowUps(spark, create_scratch_folder(spark)), data_dir)


def stream_review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean stars per business after applying out-of-order updates and deletes."""
    return run_replay(ReviewTotals(spark, create_scratch_folder(spark)), data_dir)


def stream_restaurant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each business's aspect scores as scored sentences arrive."""
    return run_replay(BusinessScores(spark, create_scratch_folder(spark)), data_dir)


def stream_rolling_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aspect scores per cuisine over four-week sliding windows."""
    return run_replay(
        RollingCuisineScores(spark, create_scratch_folder(spark)), data_dir
    )


def stream_complaint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for repeated complaints about the same aspect of a business."""
    return run_replay(ComplaintAlerts(spark, create_scratch_folder(spark)), data_dir)
