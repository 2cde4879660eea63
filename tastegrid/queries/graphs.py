"""Queries on the bipartite user-business review graph."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.graphs.core import k_core
from tastegrid.operators.graphs.similar_businesses import similar_businesses
from tastegrid.operators.graphs.similar_users import similar_users
from tastegrid.operators.graphs.visits import audience_groups, distinct_visits
from tastegrid.operators.places.restaurants import filter_restaurants
from tastegrid.operators.scoring.ratings import filter_valid_sentences
from tastegrid.scale.joins import lookup_join
from tastegrid.sources.tables import read_input, read_inputs


def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's top five matches by cosine similarity of their reviewer sets."""
    reviews, businesses = read_inputs(spark, data_dir, "reviews", "businesses")
    restaurant_reviews = lookup_join(
        reviews,
        filter_restaurants(businesses).select("business_id"),
        "business_id",
        "semi",
    )
    return similar_businesses(distinct_visits(restaurant_reviews))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar users for each active user, by Jaccard similarity of the businesses they reviewed."""
    return similar_users(distinct_visits(read_input(spark, data_dir, "reviews")))


def review_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users and businesses into connected components to identify isolated audiences."""
    return audience_groups(read_input(spark, data_dir, "reviews"))


def well_rated_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the rating graph: users and businesses with enough ratings for reliable scores."""
    return k_core(
        distinct_visits(
            filter_valid_sentences(read_input(spark, data_dir, "scored_sentences"))
        )
    )
