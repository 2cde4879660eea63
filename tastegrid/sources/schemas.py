"""Explicit schemas for inputs that are not self-describing, and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SENTENCE_KEY = ["review_id", "sentence_idx"]

BUSINESS_FIELDS = {
    "business_id": "string",
    "name": "string",
    "categories": "string",
    "latitude": "double",
    "longitude": "double",
}

STREAM_SCHEMAS = {
    "reviews": "review_id string, user_id string, business_id string, text string, stars int, posted_at timestamp",
    "review_changes": (
        "change_id bigint, review_id string, deleted boolean, user_id string, business_id string, "
        "text string, stars int, posted_at timestamp, changed_at timestamp"
    ),
    "scored_sentences": (
        "review_id string, sentence_idx int, user_id string, business_id string, topic int, score double, "
        "posted_at timestamp"
    ),
    "recommendation_requests": (
        "request_id bigint, user_id string, cuisine string, location string, requested_at timestamp"
    ),
}

# Required columns for each type of table. Extra columns are allowed.
BUSINESS_COLUMNS = ["business_id", "categories", "latitude", "longitude"]
GAZETTEER_COLUMNS = ["place_id", "state", "latitude", "longitude"]
RESTAURANT_COLUMNS = ["business_id", "categories", "location"]
FEED_COLUMNS = ["line_id", "file_name", "line"]
REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "text"]
CHANGE_COLUMNS = ["change_id", "changed_at", "deleted", *REVIEW_COLUMNS]
LEXICON_COLUMNS = ["word", "pos", "lemma", "polarity", "subjectivity", "intensity"]
STOP_WORD_COLUMNS = ["word", "list_name"]
NOUN_SENTENCE_COLUMNS = [*SENTENCE_KEY, "nouns"]
TAGGED_SENTENCE_COLUMNS = ["sentence_id", "split", "tokens"]
TOPIC_TERM_COLUMNS = ["topic", "term", "weight"]
SCORED_SENTENCE_COLUMNS = [*SENTENCE_KEY, "user_id", "business_id", "topic", "score"]
REQUEST_COLUMNS = ["request_id", "user_id", "cuisine", "location"]
RECOMMENDATION_COLUMNS = [
    "user_id",
    "rank",
    "business_id",
    "satisfaction",
    "predicted_score",
]


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source: str
) -> DataFrame:
    """Return `df` if it has all required columns, otherwise fail fast with an error that lists the missing ones."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks the required columns {missing_cols}; it has {df.columns}"
        )
    return df
