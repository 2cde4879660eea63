"""Rating aggregation. A rating is a user's mean sentence score for one aspect of one business."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    inline,
    struct,
    try_divide,
    zeroifnull,
)

from tastegrid.functions.aspects import STORED_TOPIC_ASPECTS, AspectMapping
from tastegrid.functions.stars import is_valid_score
from tastegrid.scale.copies import deduplicate
from tastegrid.sources.schemas import SENTENCE_KEY

# Default train/test split: models are trained on data posted before this timestamp and tested on the rest.
TRAINING_END = datetime(2024, 1, 1, tzinfo=UTC)

# Longer reviews are deduplicated in several chunks to keep group sizes bounded.
_SENTENCES_PER_CHUNK = 256

_SENTENCE_LEVEL_COLUMNS = ["sentence_idx", "aspect", "score"]


def filter_valid_sentences(scored_sentences: DataFrame) -> DataFrame:
    """Keep rows with a non-null user, business and topic, and a score from 1 to 5."""
    has_required_fields = (
        "user_id IS NOT NULL AND business_id IS NOT NULL AND topic IS NOT NULL"
    )
    return scored_sentences.filter(has_required_fields).filter(
        is_valid_score(col("score"))
    )


def aspect_sentences(
    scored_sentences: DataFrame, mapping: AspectMapping | None = None
) -> DataFrame:
    """Return valid sentences with their `aspect`, as in `rated_sentences` but without deduplication."""
    sentences = filter_valid_sentences(scored_sentences)
    if mapping is not None or "aspect" not in sentences.columns:
        sentences = sentences.withColumn(
            "aspect", (mapping or STORED_TOPIC_ASPECTS).aspect_of(col("topic"))
        )
    return sentences


def rated_sentences(
    scored_sentences: DataFrame,
    mapping: AspectMapping | None = None,
    dated: bool = False,
    by_review: bool = False,
) -> DataFrame:
    """Return deduplicated valid sentences, each with its `aspect` and, if `dated`, its own `posted_at`.

    Without a `mapping`, an existing `aspect` column from the topic job is kept, and otherwise topics
    are mapped with `STORED_TOPIC_ASPECTS`. Streaming input is supported, where `by_review` keeps the
    sentences of a review in one partition, as in batch mode.
    """
    review_cols = [
        "review_id",
        "user_id",
        "business_id",
        *(["posted_at"] if dated else []),
    ]
    sentences = aspect_sentences(scored_sentences, mapping).select(
        *review_cols, *_SENTENCE_LEVEL_COLUMNS
    )
    if sentences.isStreaming:
        return deduplicate(
            sentences, SENTENCE_KEY, part_number="sentence_idx" if by_review else None
        )
    return _deduplicate_in_chunks(sentences, review_cols)


def _deduplicate_in_chunks(sentences: DataFrame, review_cols: list[str]) -> DataFrame:
    """Deduplicate sentences with `collect_set`. Shuffling `review_cols` once per chunk halves the shuffle size."""
    return (
        sentences.groupBy(
            *review_cols,
            expr(f"sentence_idx DIV {_SENTENCES_PER_CHUNK} AS pack_number"),
        )
        .agg(collect_set(struct(*_SENTENCE_LEVEL_COLUMNS)).alias("pack"))
        .select(*review_cols, inline("pack"))
    )


def user_ratings(sentences: DataFrame) -> DataFrame:
    """Compute one rating per user, business and aspect, across all of the user's reviews of that business."""
    return sentences.groupBy("user_id", "business_id", "aspect").agg(
        count("*").alias("sentence_count"), avg("score").alias("score")
    )


def decimal_rating(score_sum: Column, sentence_count: Column) -> Column:
    """Return a rating, or 0 without sentences, as a decimal so it can later be subtracted from a sum exactly."""
    return zeroifnull(try_divide(score_sum, sentence_count)).cast("decimal(30, 15)")


def business_ratings(ratings: DataFrame) -> DataFrame:
    """Average the `user_ratings` per business and aspect, giving every rater equal weight."""
    return ratings.groupBy("business_id", "aspect").agg(
        count("*").alias("rater_count"), avg("score").alias("score")
    )
