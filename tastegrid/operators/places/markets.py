"""Reports by cuisine and location: market size, audience size and top-rated restaurants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

from tastegrid.functions.categories import cuisines
from tastegrid.functions.dates import utc_date
from tastegrid.functions.stars import valid_score_or_null, is_valid_score
from tastegrid.functions.ties import round_for_comparison
from tastegrid.operators.places.restaurants import restaurant_cuisines
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import materialize

# Sketches of 2^14 registers have a standard error of 0.8%.
_HLL_PRECISION = 14


def market_overview(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return restaurant, review and distinct user counts and mean stars per location and cuisine."""
    market_key = ["location", "cuisine"]
    restaurant_markets = materialize(
        restaurants.filter("location IS NOT NULL").select(
            "business_id",
            "location",
            explode(cuisines(col("categories"))).alias("cuisine"),
        )
    )
    ratings = reviews.select(
        "review_id",
        "user_id",
        "business_id",
        valid_score_or_null(col("stars")).alias("stars"),
    )
    review_stats = (
        JoinKey(ratings, "business_id")
        .join(ratings.distinct(), restaurant_markets)
        .groupBy(*market_key)
        .agg(
            count("*").alias("review_count"),
            count_distinct("user_id").alias("user_count"),
            avg("stars").alias("mean_stars"),
        )
    )
    restaurant_counts = restaurant_markets.groupBy(*market_key).agg(
        count("*").alias("restaurant_count")
    )
    return restaurant_counts.join(review_stats, market_key, "left").fillna(
        0, ["review_count", "user_count"]
    )


def top_by_average_stars(
    businesses: DataFrame, reviews: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` restaurants per cuisine by mean stars, breaking ties by highest review count."""
    averages = (
        reviews.filter(is_valid_score(col("stars")))
        .select("review_id", "business_id", "stars")
        .distinct()
        .groupBy("business_id")
        .agg(count("*").alias("review_count"), avg("stars").alias("mean_stars"))
    )
    order_by = [
        round_for_comparison("mean_stars").desc(),
        desc("review_count"),
        "business_id",
    ]
    top_restaurants = top_k(
        averages.join(restaurant_cuisines(businesses), "business_id"),
        ["cuisine"],
        order_by,
        k,
    )
    return top_restaurants.select(
        "cuisine", "rank", "business_id", "review_count", "mean_stars"
    )


def estimate_audiences(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate the distinct user count per cuisine, for each UTC year and overall (period 'all').

    Reviews are aggregated in one pass into yearly HyperLogLog sketches, whose union gives the overall estimate.
    """
    user_reviews = reviews.filter("user_id IS NOT NULL").select(
        "user_id", "business_id", year(utc_date(col("posted_at"))).alias("year")
    )
    return (
        lookup_join(user_reviews, restaurant_cuisines(businesses), "business_id")
        .groupBy("cuisine", "year")
        .agg(hll_sketch_agg("user_id", _HLL_PRECISION).alias("users"))
        .withColumn(
            "period", expr("explode(array(format_string('%04d', year), 'all'))")
        )
        .groupBy("cuisine", "period")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"))
    )
