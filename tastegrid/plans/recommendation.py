"""Recommender jobs: build, look up and refresh top-N lists, recommend unrated businesses, and answer requests."""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastegrid.functions.aspects import AspectMapping
from tastegrid.operators.places.restaurants import match_requested_markets
from tastegrid.operators.scoring.discovery import MIN_RATERS, recommend_unrated
from tastegrid.operators.scoring.matrix import RatingMatrix
from tastegrid.operators.scoring.ratings import rated_sentences
from tastegrid.operators.scoring.satisfaction import (
    LIST_LENGTH,
    Recommender,
    rank_changes,
)
from tastegrid.scale.joins import JoinKey
from tastegrid.scale.scratch import scratch_scope
from tastegrid.sources import schemas
from tastegrid.sources.lookups import lookup_by_keys, write_lookup_draft
from tastegrid.sources.tables import Version, publish, read_table, write_table


def top_lists(
    scored_sentences: DataFrame,
    list_length: int = LIST_LENGTH,
    users: DataFrame | None = None,
    mapping: AspectMapping | None = None,
) -> DataFrame:
    """Return the top-N businesses for each user, treating all sentences as a single market."""
    matrix = RatingMatrix.of(rated_sentences(scored_sentences, mapping))
    return (
        Recommender(matrix)
        .recommend(list_length, users)
        .select(*schemas.RECOMMENDATION_COLUMNS)
    )


def draft_lists(lists: DataFrame, table: str) -> Version:
    """Write a draft version laid out for point lookups by `user_id` without a full scan."""
    return write_lookup_draft(lists, table, "user_id", then_by=["rank"])


@scratch_scope()
def run_recommender(
    spark: SparkSession,
    sentences: str,
    output: str,
    list_length: int = LIST_LENGTH,
    users: Sequence[str] | None = None,
    posted_before: datetime | None = None,
    mapping: AspectMapping | None = None,
) -> DataFrame:
    """Write `recommendations` for all users, or `chosen_recommendations` for some `users`.

    A user's list is the same either way, and asking for some users leaves the stored lists of all alone.
    """
    sentences_df = read_table(spark, sentences, schemas.SCORED_SENTENCE_COLUMNS)
    if posted_before is not None:
        sentences_df = schemas.require_columns(
            sentences_df, ["posted_at"], sentences
        ).filter(col("posted_at") < posted_before)
    users_df = None if users is None else _to_user_df(spark, users)
    table = (
        f"{output}/recommendations"
        if users is None
        else f"{output}/chosen_recommendations"
    )
    return publish(
        spark,
        draft_lists(top_lists(sentences_df, list_length, users_df, mapping), table),
    ).read(spark)


def look_up_lists(
    spark: SparkSession,
    recommendations_path: str,
    users: DataFrame | Sequence[str] | str,
) -> DataFrame:
    """Look up stored recommendations without rescoring or rewriting them.

    `users` is a single user ID, a sequence of IDs, or a DataFrame with a `user_id` column.
    """
    if not isinstance(users, DataFrame):
        users = _to_user_df(spark, [users] if isinstance(users, str) else users)
    recommendations = lookup_by_keys(
        spark, recommendations_path, users.select("user_id")
    )
    return schemas.require_columns(
        recommendations, schemas.RECOMMENDATION_COLUMNS, recommendations_path
    )


def _to_user_df(spark: SparkSession, users: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"user_id": pa.array(users, pa.string())}))


def refresh_recommendations(
    spark: SparkSession, sentences: str, output: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Recompute the `recommendations` table and write the differences to `recommendation_changes`."""
    previous_df = read_table(
        spark, f"{output}/recommendations", schemas.RECOMMENDATION_COLUMNS
    )
    current_df = run_recommender(spark, sentences, output, list_length)
    return write_table(
        rank_changes(previous_df, current_df), f"{output}/recommendation_changes"
    )


@scratch_scope()
def run_discovery(
    spark: SparkSession,
    sentences: str,
    output: str,
    list_length: int = LIST_LENGTH,
    min_raters: int = MIN_RATERS,
    tolerance: float = 0.0,
    mapping: AspectMapping | None = None,
) -> DataFrame:
    """Write `discoveries`: each user's top-N businesses among those they have not rated."""
    sentences_df = read_table(spark, sentences, schemas.SCORED_SENTENCE_COLUMNS)
    recommendations = recommend_unrated(
        RatingMatrix.of(rated_sentences(sentences_df, mapping)),
        list_length,
        min_raters,
        tolerance,
    )
    return write_table(recommendations.drop("market"), f"{output}/discoveries")


@scratch_scope()
def answer_requests(
    spark: SparkSession,
    requests: str,
    restaurants: str,
    sentences: str,
    output: str,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Write `answers`: recommendations for each request's user, cuisine and location.

    `restaurants` is the path to the table of located restaurants. All requested markets are scored in one batch,
    each using the ratings of all its users.
    """
    requests_df = (
        read_table(spark, requests, schemas.REQUEST_COLUMNS)
        .select(*schemas.REQUEST_COLUMNS)
        .dropna()
    )
    restaurants_df = read_table(spark, restaurants, schemas.RESTAURANT_COLUMNS)
    sentences_df = read_table(spark, sentences, schemas.SCORED_SENTENCE_COLUMNS)
    matrix = RatingMatrix.per_market(
        rated_sentences(sentences_df),
        match_requested_markets(requests_df, restaurants_df),
    )
    recommendations = Recommender(matrix).recommend(
        list_length, users=requests_df.select(*matrix.user_key)
    )
    answers = (
        JoinKey(requests_df, matrix.user_key)
        .join(requests_df.distinct(), recommendations)
        .drop(*matrix.user_key)
    )
    return write_table(answers, f"{output}/answers")
