"""Queries on restaurant locations and markets."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.places import (
    density,
    geocoding,
    markets,
    neighbors,
    restaurants,
)
from tastegrid.plans.selection import DEFAULT_CUISINE, DEFAULT_LOCATION, run_selection
from tastegrid.scale.scratch import materialize, create_scratch_folder
from tastegrid.sources.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS
from tastegrid.sources.tables import input_path, read_input

SWEPT_RADII = [0.125, 0.25, 0.5, 1.0, 2.0]


def _read_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants.filter_restaurants(read_input(spark, data_dir, "businesses"))


def restaurant_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant with its categories, coordinates, city cluster, and that cluster's centroid and name."""
    businesses = read_input(spark, data_dir, "businesses").select(*BUSINESS_COLUMNS)
    return restaurants.locate_restaurants(
        businesses, read_input(spark, data_dir, "gazetteer")
    )


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into cities with DBSCAN, labelling each as a core, border or noise point."""
    return density.cluster_businesses(_read_restaurants(spark, data_dir)).select(
        "business_id", "cluster", "role"
    )


def approx_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the city clusters with a 10% radius tolerance. Cost scales with area rather than row count."""
    clustered = density.cluster_approximately(_read_restaurants(spark, data_dir))
    return clustered.selectExpr("business_id", "cluster", "role = 'core' AS is_core")


def cluster_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters and point roles for five radii, to find one that neither splits nor merges cities."""
    return density.sweep_radii(_read_restaurants(spark, data_dir), SWEPT_RADII)


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city cluster's size, centroid and state."""
    clustered = density.cluster_businesses(_read_restaurants(spark, data_dir))
    return geocoding.geocode_clusters(
        clustered, read_input(spark, data_dir, "gazetteer")
    )


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city clusters that could not be reverse geocoded, to show gaps in gazetteer coverage."""
    return restaurants.unnamed_centers(restaurant_locations(spark, data_dir))


def geocode_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode every restaurant, clustered or not, to the nearest gazetteer place and its state."""
    points = _read_restaurants(spark, data_dir).select(
        "business_id", "latitude", "longitude"
    )
    return geocoding.with_nearest_place(
        points, read_input(spark, data_dir, "gazetteer")
    ).drop("latitude", "longitude")


def nearest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's five nearest neighbors within 5 km."""
    return neighbors.nearest_neighbors(_read_restaurants(spark, data_dir))


def business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant IDs for the default cuisine and location."""
    return restaurants.select_restaurant_ids(
        restaurant_locations(spark, data_dir), DEFAULT_CUISINE, DEFAULT_LOCATION
    )


def requested_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant IDs for each requested cuisine and location."""
    requests = read_input(spark, data_dir, "recommendation_requests")
    return restaurants.match_requested_markets(
        requests, materialize(restaurant_locations(spark, data_dir))
    )


def cuisine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant reviews for the default cuisine across all locations."""
    restaurant_ids = restaurants.select_restaurant_ids(
        _read_restaurants(spark, data_dir), DEFAULT_CUISINE
    )
    return restaurants.get_business_reviews(
        read_input(spark, data_dir, "reviews").select(*REVIEW_COLUMNS), restaurant_ids
    )


def select_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the selection job for the default cuisine and location, and return the stored reviews."""
    input_paths = [
        input_path(data_dir, name) for name in ("businesses", "gazetteer", "reviews")
    ]
    return run_selection(spark, *input_paths, create_scratch_folder(spark)).select(
        *REVIEW_COLUMNS
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each cuisine-location market, to show which have enough reviews for recommendations."""
    return markets.market_overview(
        restaurant_locations(spark, data_dir), read_input(spark, data_dir, "reviews")
    )


def average_rating_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine's top five restaurants by mean star rating, as a non-personalized baseline."""
    businesses = read_input(spark, data_dir, "businesses")
    return markets.top_by_average_stars(
        businesses, read_input(spark, data_dir, "reviews")
    )


def approx_cuisine_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reviewer count for each cuisine, per year and overall."""
    businesses = read_input(spark, data_dir, "businesses")
    return markets.estimate_audiences(
        businesses, read_input(spark, data_dir, "reviews")
    )
