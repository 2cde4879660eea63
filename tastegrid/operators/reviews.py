"""Deduplication, validation and change data capture (CDC) for the review table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct, when

from tastegrid.functions.categories import is_restaurant
from tastegrid.functions.text import has_sentence
from tastegrid.scale.copies import deduplicate
from tastegrid.scale.joins import JoinKey, lookup_join, prefiltered_lookup_join

# Ordering columns for changes to a review. The change with the greatest values is the latest.
CHANGE_ORDER = ["changed_at", "change_id"]


def deduplicate_reviews(reviews: DataFrame, task_bytes: int | None = None) -> DataFrame:
    """Return one row per review. Rows with the same `review_id` must be exact duplicates.

    The result is partitioned by `review_id`, so grouping its sentences or tokens needs no shuffle.
    `task_bytes` controls the partition size, as in `deduplicate`.
    """
    return deduplicate(reviews, ["review_id"], task_bytes)


def validate_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each distinct review with its row count (`copies`) and a `status`: 'ok' or the first failed check."""
    distinct_reviews = reviews.groupBy(*reviews.columns).agg(count("*").alias("copies"))
    business_lookup = businesses.select(
        "business_id",
        is_restaurant(col("categories")).eqNullSafe(True).alias("serves_food"),
    )
    status = (
        when(col("user_id").isNull(), "no_user")
        .when(col("business_id").isNull(), "no_business")
        .when(col("serves_food").isNull(), "unknown_business")
        .when(~col("serves_food"), "not_restaurant")
        .when(~has_sentence(col("text")), "no_text")
        .otherwise("ok")
    )
    joined = JoinKey(reviews, "business_id").join(
        distinct_reviews, business_lookup, "left"
    )
    return joined.select(*distinct_reviews.columns, status.alias("status"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each review, regardless of arrival order."""
    latest = max_by(struct(*changes.drop("review_id").columns), struct(*CHANGE_ORDER))
    return (
        changes.groupBy("review_id")
        .agg(latest.alias("latest"))
        .select("review_id", "latest.*")
    )


def filter_newer_changes(
    changes: DataFrame,
    applied_changes: DataFrame,
    key: str = "review_id",
    order_cols: Sequence[str] = CHANGE_ORDER,
) -> DataFrame:
    """Keep changes that are newer than the applied change for their key, if any. Both inputs need unique keys."""
    applied_versions = applied_changes.select(key, struct(*order_cols).alias("applied"))
    is_newer = col("applied").isNull() | (struct(*order_cols) > col("applied"))
    return (
        prefiltered_lookup_join(changes, applied_versions, key, "left")
        .filter(is_newer)
        .drop("applied")
    )


def replace_by_review(
    existing: DataFrame, changed_reviews: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Drop the `existing` rows for `changed_reviews` and append the `replacements`.

    Columns missing from either `existing` or `replacements` are filled with nulls.
    """
    unchanged = lookup_join(
        existing, changed_reviews.select("review_id"), "review_id", "anti"
    )
    return unchanged.unionByName(replacements, allowMissingColumns=True)
