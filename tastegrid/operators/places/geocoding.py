"""Reverse geocoding using a distance join with a gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from tastegrid.functions.geometry import (
    chord_km,
    coordinate_label,
    distance_km,
    is_valid_coordinate,
    position,
)
from tastegrid.operators.places.cubes import (
    AXES,
    CUBE_COLUMNS,
    explode_nearby_cubes,
    with_cube_index,
)
from tastegrid.operators.places.density import NOISE
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize

MAX_PLACE_KM = 150.0

# Pad the search radius so floating-point error does not exclude a place exactly at the limit.
_MARGIN_KM = 1e-6


def with_nearest_place(
    points: DataFrame, gazetteer: DataFrame, max_km: float = MAX_PLACE_KM
) -> DataFrame:
    """Add `place_id`, `state` and `distance_km` of the nearest place to each distinct row of `points`.

    Ties are broken by the smallest place id. All three columns are null if the coordinates are invalid
    or no place lies within `max_km`.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    search_radius = lit(chord_km(max_km) + _MARGIN_KM)
    valid_position = position(
        *(
            when(is_valid_coordinate(latitude, longitude), c)
            for c in (latitude, longitude)
        )
    )
    places = explode_nearby_cubes(
        gazetteer.withColumns(valid_position), search_radius, 2 * search_radius
    ).selectExpr(
        *CUBE_COLUMNS,
        "place_id",
        "state",
        "latitude AS place_lat",
        "longitude AS place_lon"
    )
    indexed_points = with_cube_index(
        points.withColumns(valid_position), 2 * search_radius
    ).drop(*AXES)
    candidates = (
        lookup_join(indexed_points, materialize(places), CUBE_COLUMNS)
        .withColumn(
            "distance_km",
            distance_km(latitude, longitude, col("place_lat"), col("place_lon")),
        )
        .filter(col("distance_km") <= max_km)
        .select(
            *points.columns,
            struct("distance_km", "place_id", "state").alias("candidate")
        )
    )
    return (
        candidates.unionByName(points, allowMissingColumns=True)
        .groupBy(*points.columns)
        .agg(F.min("candidate").alias("nearest"))
        .select(
            *points.columns, "nearest.place_id", "nearest.state", "nearest.distance_km"
        )
    )


def geocode_clusters(
    clustered: DataFrame, gazetteer: DataFrame, max_km: float = MAX_PLACE_KM
) -> DataFrame:
    """Return one row per cluster with its size, centroid and `location`.

    The location is the state of the place nearest the centroid. If there is none, `resolved` is false and
    the location falls back to the centroid's coordinates.
    """
    # Materialize because the search reads centroids twice and matches by value; recomputed averages could differ slightly.
    centroids = materialize(
        clustered.filter(col("cluster") != NOISE)
        .groupBy("cluster")
        .agg(
            count("*").alias("restaurant_count"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
        )
    )
    return with_nearest_place(centroids, gazetteer, max_km).select(
        "cluster",
        "restaurant_count",
        col("latitude").alias("center_lat"),
        col("longitude").alias("center_lon"),
        "place_id",
        coalesce("state", coordinate_label(col("latitude"), col("longitude"))).alias(
            "location"
        ),
        col("state").isNotNull().alias("resolved"),
    )
