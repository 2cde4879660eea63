"""Filtering of restaurants and their reviews by cuisine and location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, rlike, split

from tastegrid.functions.categories import (
    cuisines,
    is_literal_pattern,
    is_restaurant,
    valid_pattern,
)
from tastegrid.operators.places.density import (
    MIN_POINTS,
    NOISE,
    RADIUS,
    cluster_businesses,
)
from tastegrid.operators.places.geocoding import geocode_clusters
from tastegrid.operators.reviews import deduplicate_reviews
from tastegrid.scale.joins import block_join, lookup_join
from tastegrid.scale.scratch import materialize

LOCATION_COLUMNS = ["cluster", "location", "resolved", "center_lat", "center_lon"]

# Maximum length of the keyword prefix used as a join key to find candidate category labels.
_PREFIX_LENGTH = 4


def filter_restaurants(businesses: DataFrame) -> DataFrame:
    """Return the businesses whose categories mention restaurants."""
    return businesses.filter(is_restaurant(col("categories")))


def restaurant_cuisines(businesses: DataFrame) -> DataFrame:
    """Return a materialized lookup table with one row per restaurant (`business_id`) and `cuisine`."""
    cuisine = explode(cuisines(col("categories"))).alias("cuisine")
    return materialize(filter_restaurants(businesses).select("business_id", cuisine))


def locate_restaurants(
    businesses: DataFrame,
    gazetteer: DataFrame,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Return the restaurants enriched with their city cluster, its centroid and its location name.

    Restaurants outside every cluster, or with invalid coordinates, have cluster -1 and a null location.
    """
    restaurants = filter_restaurants(businesses).drop(*LOCATION_COLUMNS)
    clustered = materialize(cluster_businesses(restaurants, radius, min_points))
    cluster_locations = geocode_clusters(clustered, gazetteer).select(*LOCATION_COLUMNS)
    restaurants_with_cluster = restaurants.join(
        clustered.select("business_id", "cluster"), "business_id", "left"
    )
    return (
        lookup_join(restaurants_with_cluster, cluster_locations, "cluster", "left")
        .fillna({"cluster": NOISE, "resolved": False})
        .select(*restaurants.columns, *LOCATION_COLUMNS)
    )


def unnamed_centers(restaurants: DataFrame) -> DataFrame:
    """Return the clusters of geocoded restaurants whose centroid did not resolve to a state, with their sizes."""
    return (
        restaurants.filter((col("cluster") != NOISE) & ~col("resolved"))
        .groupBy("cluster", "location", "center_lat", "center_lon")
        .agg(count("*").alias("restaurant_count"))
    )


def select_restaurant_ids(
    restaurants: DataFrame, cuisine: str, location: str | None = None
) -> DataFrame:
    """Return the ids of restaurants whose categories match the regular expression `cuisine`.

    If `location` is given, also filter by it. This requires the output of `locate_restaurants`.
    """
    matched = restaurants.filter(col("categories").rlike(cuisine))
    if location is not None:
        matched = matched.filter(col("location") == location)
    return matched.select("business_id")


def get_business_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return deduplicated reviews of the given businesses. Other reviews are filtered out before any shuffle."""
    matched = lookup_join(
        reviews, businesses.select("business_id"), "business_id", "semi"
    )
    return deduplicate_reviews(matched.select(*reviews.columns))


def match_requested_markets(requests: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the geocoded `restaurants` that match each requested (`cuisine`, `location`) pair.

    A cuisine is a regular expression; an invalid one matches nothing. Literal keywords, the common case, are
    matched with equi-joins. Only the remaining patterns are evaluated against each categories string in their location.
    """
    markets = materialize(requests.select("cuisine", "location").dropna().distinct())
    is_literal = is_literal_pattern(col("cuisine"))
    listings = restaurants.select("location", "categories", "business_id").dropna()
    location_categories = materialize(
        listings.select("location", "categories").distinct()
    )
    patterns = markets.filter(~is_literal).withColumn(
        "pattern", valid_pattern(col("cuisine"))
    )
    regex_matches = (
        block_join(location_categories, patterns, ["location"])
        .filter(rlike("categories", "pattern"))
        .drop("pattern")
    )
    matches = _match_cuisine_keywords(
        markets.filter(is_literal), location_categories
    ).unionByName(regex_matches)
    return lookup_join(listings, matches, ["location", "categories"]).select(
        "cuisine", "location", "business_id"
    )


def _match_cuisine_keywords(
    markets: DataFrame, location_categories: DataFrame
) -> DataFrame:
    """Match each literal `cuisine` to the `categories` strings in its `location` that contain any of its keywords."""
    category_labels = location_categories.withColumn(
        "label", explode(split("categories", ","))
    )
    ngrams_sql = ", ".join(
        f"substring(label, start, {length})" for length in range(1, _PREFIX_LENGTH + 1)
    )
    label_ngrams = (
        category_labels.select("label")
        .distinct()
        .selectExpr("label", "explode(sequence(1, length(label))) AS start")
        .selectExpr("label", f"explode(array({ngrams_sql})) AS lead")
    )
    keywords = markets.withColumn("word", explode(split("cuisine", r"\|")))
    prefixes = keywords.selectExpr(
        "word", f"left(word, {_PREFIX_LENGTH}) AS lead"
    ).distinct()
    matching_labels = (
        lookup_join(label_ngrams, prefixes, "lead")
        .filter("contains(label, word)")
        .drop("lead")
        .distinct()
    )
    requested_labels = lookup_join(keywords, matching_labels, "word")
    return (
        lookup_join(category_labels, requested_labels, ["location", "label"])
        .select("location", "categories", "cuisine")
        .distinct()
    )
