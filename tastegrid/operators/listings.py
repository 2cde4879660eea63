"""Upserts of new and changed listings into the business directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from tastegrid.sources.schemas import BUSINESS_FIELDS

_NON_KEY_COLUMNS = [name for name in BUSINESS_FIELDS if name != "business_id"]


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest typed listing (highest `line_id`) for each business."""
    latest = max_by(struct("line_id", *_NON_KEY_COLUMNS), "line_id").alias("latest")
    return listings.groupBy("business_id").agg(latest).select("business_id", "latest.*")


def upsert_listings(businesses: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert typed `listings` into `businesses`, using the listing with the highest `line_id` per business.

    A listing overwrites all of its fields, even with nulls; other columns of `businesses` are preserved.
    `origin` records the merge action for each row: 'inserted', 'updated' or 'kept'.
    """
    latest = latest_listings(listings).select(
        "business_id", struct(*_NON_KEY_COLUMNS).alias("listing")
    )
    listing = col("listing")
    update_columns = [name for name in _NON_KEY_COLUMNS if name in businesses.columns]
    merge_action = (
        when(listing.isNull(), "kept")
        .when(col("known"), "updated")
        .otherwise("inserted")
    )
    merged_values = {
        name: when(listing.isNull(), col(name)).otherwise(listing[name])
        for name in update_columns
    }
    return (
        businesses.withColumn("known", lit(True))
        .join(latest, "business_id", "full")
        .withColumns({**merged_values, "origin": merge_action})
        .drop("known", "listing")
    )
