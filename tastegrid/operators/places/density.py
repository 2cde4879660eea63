"""Density-based clustering (DBSCAN) of coordinates, using Euclidean distance on raw degrees.

In a city nearly all points are neighbors, so a self-join would be quadratic. Points are instead
bucketed into square cells whose diagonal is shorter than the radius (Gan and Tao, "DBSCAN
Revisited", 2015). A cell with at least `min_points` points contains only core points, and core points
in the same cell share a cluster. Only points in sparse cells (fewer than `min_points`) need a neighbor
search, and clusters are the connected components of the much smaller cell graph.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    rint,
    row_number,
)

from tastegrid.functions.geometry import is_valid_coordinate
from tastegrid.operators.graphs.components import connected_components
from tastegrid.operators.places import boxes
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize, materialize_with_count

# Defaults for city-scale clusters: at least 100 restaurants within a one-degree radius.
RADIUS = 1.0
MIN_POINTS = 100

NOISE = -1

# With a cell size of radius / 1.5, the diagonal is 0.94 radii and neighbors are at most two cells away.
_CELLS_PER_RADIUS = 1.5
_NEIGHBOR_CELL_RANGE = 2

# A cell id packs the radius index, row and column into one long, which limits the size and number of radii.
_CELLS_PER_AXIS = 2**28
_MIN_RADIUS = 1e-5
_MAX_RADII = 100

_POINT_KEY = ["radius", "business_id"]
_POINT_COLUMNS = [*_POINT_KEY, "latitude", "longitude"]


def cluster_businesses(
    businesses: DataFrame, radius: float = RADIUS, min_points: int = MIN_POINTS
) -> DataFrame:
    """Assign each business with valid coordinates a `cluster` and a `role`: core, border or noise.

    A core point has at least `min_points` businesses, including itself, within `radius`. Clusters are
    numbered from 0 by their smallest core point id, and a border point joins the lowest-numbered
    cluster within `radius`, so the result does not depend on row order. Noise has cluster -1.
    """
    return _run_dbscan(_to_weighted_points(businesses), [radius], min_points).drop(
        "radius"
    )


def sweep_radii(
    businesses: DataFrame, radii: Sequence[float], min_points: int = MIN_POINTS
) -> DataFrame:
    """Run DBSCAN for all radii in shared passes and return the cluster and role counts per radius."""
    role_count_columns = [f"{role}_count" for role in ("core", "border", "noise")]
    clusters = (
        _run_dbscan(_to_weighted_points(businesses), radii, min_points)
        .groupBy("radius", "cluster")
        .agg(
            *(
                expr(f"count_if(role = '{role}') AS {role}_count")
                for role in ("core", "border", "noise")
            )
        )
    )
    summary = clusters.groupBy("radius").agg(
        count_if(col("cluster") != NOISE).alias("cluster_count"),
        *(F.sum(name).alias(name) for name in role_count_columns),
        expr("max(core_count + border_count) AS largest_cluster"),
    )
    all_radii = businesses.sparkSession.range(1).select(
        explode(_validate_radii(radii)).alias("radius")
    )
    return all_radii.join(summary, "radius", "left").fillna(0)


def cluster_approximately(
    businesses: DataFrame,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    tolerance: float = 0.1,
) -> DataFrame:
    """Approximate `cluster_businesses`: businesses up to `1 + tolerance` radii apart may count as neighbors.

    Businesses are snapped to a grid and the weighted grid points are clustered, so the cost
    after the first aggregation depends on the area covered, not on the number of businesses.
    """
    # Snapping changes a distance by at most grid_step * sqrt(2), which is less than radius * tolerance / 2.
    grid_step = radius * tolerance / 3
    snapped = _to_weighted_points(businesses).select(
        "business_id",
        *(
            (rint(col(axis) / grid_step) * grid_step).alias(axis)
            for axis in ("latitude", "longitude")
        ),
    )
    grid_points = snapped.groupBy("latitude", "longitude").agg(
        F.min("business_id").alias("business_id"), count("*").alias("weight")
    )
    clustered = _run_dbscan(
        grid_points, [radius * (1 + tolerance / 2)], min_points
    ).drop("radius", "business_id")
    return lookup_join(snapped, clustered, ["latitude", "longitude"]).select(
        "business_id", "cluster", "role"
    )


def _to_weighted_points(businesses: DataFrame) -> DataFrame:
    valid_businesses = businesses.filter(
        is_valid_coordinate(col("latitude"), col("longitude"))
    )
    return valid_businesses.selectExpr(
        "business_id", "latitude", "longitude", "1L AS weight"
    )


def _validate_radii(radii: Sequence[float]) -> Column:
    """Validate the radii and return their sorted distinct values as an array literal."""
    if not 1 <= len(radii) <= _MAX_RADII or min(radii) < _MIN_RADIUS:
        raise ValueError(
            f"expected 1 to {_MAX_RADII} radii of at least {_MIN_RADIUS} degrees, got {list(radii)}"
        )
    return lit(sorted({float(radius) for radius in radii}))


def _run_dbscan(
    points: DataFrame, radii: Sequence[float], min_points: int
) -> DataFrame:
    """Return one row per radius and weighted point, with its coordinates, cluster and role."""
    points = materialize(_assign_grid_cells(points, radii))
    non_core_points = materialize(_find_non_core_points(points, min_points))
    core_points = lookup_join(
        points, non_core_points.select(*_POINT_KEY), _POINT_KEY, "anti"
    )
    core_points = lookup_join(
        core_points, materialize(_cluster_cells(core_points)), "cell"
    )
    border_and_noise = (
        _join_within_radius(non_core_points, core_points)
        .select(*_POINT_COLUMNS, "cluster")
        .unionByName(non_core_points.select(*_POINT_COLUMNS), allowMissingColumns=True)
        .groupBy(*_POINT_COLUMNS)
        .agg(
            expr(f"coalesce(min(cluster), {NOISE}) AS cluster"),
            expr("if(count(cluster) = 0, 'noise', 'border') AS role"),
        )
    )
    return core_points.selectExpr(
        *_POINT_COLUMNS, "cluster", "'core' AS role"
    ).unionByName(border_and_noise)


def _assign_grid_cells(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Explode each point to one row per `radius`, with its `cell` id in that radius's grid."""
    row, column = (
        f"floor({axis} * {_CELLS_PER_RADIUS}D / radius)"
        for axis in ("latitude", "longitude")
    )
    return (
        points.select("*", posexplode(_validate_radii(radii)).alias("grid", "radius"))
        .withColumn(
            "cell",
            expr(
                f"(grid * {_CELLS_PER_AXIS}L + {row}) * {_CELLS_PER_AXIS}L + {column}"
            ),
        )
        .drop("grid")
    )


def _explode_nearby_cells(df: DataFrame) -> DataFrame:
    """Explode each row to every `cell` in its neighborhood, keeping the original cell as `home`."""
    offsets = range(-_NEIGHBOR_CELL_RANGE, _NEIGHBOR_CELL_RANGE + 1)
    cells_sql = ", ".join(
        f"home + {dy * _CELLS_PER_AXIS + dx}" for dy in offsets for dx in offsets
    )
    return df.withColumnRenamed("cell", "home").selectExpr(
        "*", f"explode(array({cells_sql})) AS cell"
    )


def _join_within_radius(query_points: DataFrame, points: DataFrame) -> DataFrame:
    """Join each query point to the points in its `cell` that are within the radius.

    Query points come only from sparse cells, which bounds the join fan-out per point.
    """
    candidates = points.drop(*_POINT_KEY).withColumnsRenamed(
        {"latitude": "other_lat", "longitude": "other_lon"}
    )
    return lookup_join(
        candidates, query_points.select(*_POINT_COLUMNS, "cell"), "cell"
    ).filter(boxes.within_radius_sql("latitude - other_lat", "longitude - other_lon"))


def _find_non_core_points(points: DataFrame, min_points: int) -> DataFrame:
    """Return the points with fewer than `min_points` neighbors, with one row per `cell` within their radius.

    Cells fully inside a point's radius contribute their total weight. Partially covered cells are only
    scanned if they could change the result.
    """
    cells = materialize(
        points.groupBy("cell").agg(
            F.sum("weight").alias("members"), boxes.bounding_box()
        )
    )
    sparse_points = lookup_join(
        points, cells.filter(col("members") < min_points).select("cell"), "cell", "semi"
    )
    candidates = materialize(
        lookup_join(_explode_nearby_cells(sparse_points), cells, "cell")
        .filter(boxes.INTERSECTS_BOX)
        .withColumn("covered", expr(boxes.COVERS_BOX))
        .groupBy(*_POINT_COLUMNS)
        .agg(
            expr("sum(if(covered, members, 0)) AS at_least"),
            expr("sum(members) AS at_most"),
            expr("collect_list(struct(cell, covered)) AS reached"),
        )
        .filter(col("at_least") < min_points)
        .select(*_POINT_COLUMNS, "at_least", "at_most", inline("reached"))
    )
    query_points = candidates.filter(~col("covered") & (col("at_most") >= min_points))
    neighbor_counts = (
        _join_within_radius(query_points, points)
        .groupBy(*_POINT_KEY)
        .agg(F.sum("weight").alias("counted"))
    )
    return (
        candidates.join(neighbor_counts, _POINT_KEY, "left")
        .filter(expr("at_least + coalesce(counted, 0)") < min_points)
        .select(*_POINT_COLUMNS, "cell")
    )


def _cluster_cells(core_points: DataFrame) -> DataFrame:
    """Assign a `cluster` to each `cell` that contains core points."""
    cells = materialize(
        core_points.groupBy("radius", "cell").agg(
            F.min("business_id").alias("first_id"), boxes.bounding_box()
        )
    )
    components = _connect_cells(cells, core_points).withColumnRenamed("node", "cell")
    labeled_cells = cells.join(components, "cell", "left").withColumn(
        "component", coalesce("component", "cell")
    )
    # Clusters are more than a radius apart, so the globe's area bounds the size of each window partition.
    cluster_id = row_number().over(Window.partitionBy("radius").orderBy("first_id")) - 1
    cluster_ids = (
        labeled_cells.groupBy("radius", "component")
        .agg(F.min("first_id").alias("first_id"))
        .select("component", cluster_id.alias("cluster"))
    )
    return labeled_cells.join(cluster_ids, "component").select("cell", "cluster")


def _connect_cells(cells: DataFrame, core_points: DataFrame) -> DataFrame:
    """Return the connected components of cells, linking cells that have core points within the radius of each other.

    Bounding box checks resolve most cell pairs. Core points are only rescanned for pairs that are
    unresolved and not already connected through other cells.
    """
    other_cells = cells.selectExpr("cell", "box AS other_box")
    nearby_pairs = lookup_join(
        _explode_nearby_cells(cells).filter("home < cell"), other_cells, "cell"
    )
    pairs = materialize(
        boxes.compare_boxes(nearby_pairs).selectExpr(
            "home AS source", "cell AS target", "radius", "touch"
        )
    )
    edges = pairs.filter("touch").select("source", "target")
    components = connected_components(edges)

    unresolved = pairs.filter("NOT touch")
    for endpoint in ("source", "target"):
        unresolved = lookup_join(
            unresolved,
            components.toDF(endpoint, f"{endpoint}_component"),
            endpoint,
            "left",
        )
    unresolved, unresolved_count = materialize_with_count(
        unresolved.filter(
            "coalesce(source_component, source) != coalesce(target_component, target)"
        )
    )
    if unresolved_count == 0:
        return components
    return connected_components(
        materialize(
            edges.unionByName(boxes.filter_connected_pairs(unresolved, core_points))
        )
    )
