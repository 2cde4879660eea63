"""Selection jobs: assign locations to restaurants, then filter reviews by cuisine and location."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tastegrid.operators.places.density import MIN_POINTS, RADIUS
from tastegrid.operators.places.restaurants import (
    select_restaurant_ids,
    locate_restaurants,
    get_business_reviews,
    unnamed_centers,
)
from tastegrid.operators.reviews import replace_by_review
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize, materialize_with_count, scratch_scope
from tastegrid.sources import schemas
from tastegrid.sources.business_csv import read_business_csv
from tastegrid.sources.merging import draft_merge
from tastegrid.sources.tables import Version, read_table, write_table

DEFAULT_CUISINE = "Italian"
DEFAULT_LOCATION = "Nevada"

logger = logging.getLogger(__name__)


@scratch_scope()
def locate_from_csv(
    spark: SparkSession,
    business_csv: str,
    gazetteer: str,
    output: str,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    multiline: bool = False,
    by_location: bool = False,
) -> DataFrame:
    """Read business CSV files and write the `restaurants` and `unnamed_centers` tables under `output`.

    `by_location` partitions `restaurants` by location to enable partition pruning.
    """
    gazetteer_df = read_table(spark, gazetteer, schemas.GAZETTEER_COLUMNS)
    businesses_df = materialize(read_business_csv(spark, business_csv, multiline))
    return _write_restaurants(
        locate_restaurants(businesses_df, gazetteer_df, radius, min_points),
        output,
        by_location,
    )


@scratch_scope()
def run_selection(
    spark: SparkSession,
    businesses: str,
    gazetteer: str,
    reviews: str,
    output: str,
    cuisine: str = DEFAULT_CUISINE,
    location: str = DEFAULT_LOCATION,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    by_location: bool = False,
) -> DataFrame:
    """Write `restaurants`, `unnamed_centers` and the selected `reviews` under `output`.

    All restaurants are clustered into cities before the `cuisine` regex filter is applied.
    """
    businesses_df = read_table(spark, businesses, schemas.BUSINESS_COLUMNS)
    gazetteer_df = read_table(spark, gazetteer, schemas.GAZETTEER_COLUMNS)
    all_reviews = read_table(spark, reviews, schemas.REVIEW_COLUMNS)
    restaurants = _write_restaurants(
        locate_restaurants(businesses_df, gazetteer_df, radius, min_points),
        output,
        by_location,
    )
    market_reviews = get_business_reviews(
        all_reviews, select_restaurant_ids(restaurants, cuisine, location)
    )
    return write_table(market_reviews, f"{output}/reviews")


def select_market(
    restaurants: DataFrame,
    reviews: DataFrame,
    cuisine: str,
    location: str,
    updates: DataFrame | None = None,
) -> DataFrame:
    """Return the reviews for a cuisine and location, after applying `updates` (the latest change per review)."""
    restaurant_ids = select_restaurant_ids(restaurants, cuisine, location)
    market_reviews = get_business_reviews(reviews, restaurant_ids)
    return (
        market_reviews
        if updates is None
        else replace_by_review(
            market_reviews, updates, _filter_review_upserts(updates, restaurant_ids)
        )
    )


def revise_market(
    base: Version,
    earlier_restaurants: DataFrame,
    restaurants: DataFrame,
    reviews: DataFrame,
    cuisine: str,
    location: str,
    updates: DataFrame | None = None,
) -> Version:
    """Write a draft of `select_market` incrementally, by merging restaurant and review changes into `base`.

    The full `reviews` table is scanned only if a restaurant has been added to the market.
    """
    existing_df = base.read(reviews.sparkSession)
    previous_restaurant_ids = select_restaurant_ids(
        earlier_restaurants, cuisine, location
    )
    restaurant_ids = materialize(select_restaurant_ids(restaurants, cuisine, location))
    added_restaurant_ids, added_count = materialize_with_count(
        restaurant_ids.subtract(previous_restaurant_ids)
    )
    stale_review_ids = lookup_join(
        existing_df, restaurant_ids, "business_id", "anti"
    ).select("review_id")
    upserts = (
        get_business_reviews(reviews, added_restaurant_ids)
        if added_count
        else reviews.limit(0)
    )
    if updates is not None:
        change_ids = existing_df.unionByName(
            updates.select("change_id").limit(0), allowMissingColumns=True
        )
        change_ids = change_ids.selectExpr("review_id", "change_id AS held")
        change_ids = materialize(
            lookup_join(
                change_ids, updates.select("review_id", "change_id"), "review_id"
            )
        )
        pending_upserts = _filter_review_upserts(updates, restaurant_ids).join(
            change_ids.filter("held = change_id"), "review_id", "anti"
        )
        stale_review_ids = stale_review_ids.union(
            change_ids.filter("held IS DISTINCT FROM change_id").select("review_id")
        )
        upserts = replace_by_review(upserts, updates, pending_upserts)
    upserts = materialize(upserts)
    return draft_merge(
        base, stale_review_ids.union(upserts.select("review_id")).distinct(), upserts
    )


def _filter_review_upserts(changes: DataFrame, restaurant_ids: DataFrame) -> DataFrame:
    return lookup_join(
        changes.filter("NOT deleted").drop("deleted", "changed_at"),
        restaurant_ids,
        "business_id",
        "semi",
    )


def _write_restaurants(
    restaurants: DataFrame, output: str, by_location: bool
) -> DataFrame:
    written_df = write_table(
        restaurants, f"{output}/restaurants", ["location"] if by_location else []
    )
    observation = Observation()
    write_table(
        unnamed_centers(written_df).observe(observation, count("*").alias("rows")),
        f"{output}/unnamed_centers",
    )
    if unnamed_count := observation.get["rows"]:
        logger.warning(
            "%d city centres have no state; see %s/unnamed_centers",
            unnamed_count,
            output,
        )
    return written_df
