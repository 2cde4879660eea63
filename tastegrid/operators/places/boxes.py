"""Bounding boxes and connectivity checks for point groups in the latitude-longitude plane.

Two groups are connected if a point in one lies within `radius` of a point in the other. The distance
bounds use the same arithmetic as the point distance, and floating-point operations are monotonic, so
the two are always consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize

# Number of subdivisions per axis for a box whose connectivity is unresolved.
_SPLITS_PER_AXIS = 8


def within_radius_sql(lat_delta: str, lon_delta: str) -> str:
    """Build a SQL predicate that checks whether an offset in degrees is within the `radius` column."""
    return f"({lat_delta}) * ({lat_delta}) + ({lon_delta}) * ({lon_delta}) <= radius * radius"


# Spatial predicates comparing the circle around a row's `latitude` and `longitude` with its `box`.
INTERSECTS_BOX = within_radius_sql(
    "greatest(box.south - latitude, latitude - box.north, 0)",
    "greatest(box.west - longitude, longitude - box.east, 0)",
)
COVERS_BOX = within_radius_sql(
    "greatest(latitude - box.south, box.north - latitude)",
    "greatest(longitude - box.west, box.east - longitude)",
)

_BOXES_WITHIN_RADIUS = within_radius_sql(
    "greatest(box.south - other_box.north, other_box.south - box.north, 0)",
    "greatest(box.west - other_box.east, other_box.west - box.east, 0)",
)
_EXTREME_PAIR_WITHIN_RADIUS = within_radius_sql("p[0] - q[0]", "p[1] - q[1]")
_ANY_EXTREME_PAIR_WITHIN_RADIUS = f"exists(box.outposts, p -> exists(other_box.outposts, q -> {_EXTREME_PAIR_WITHIN_RADIUS}))"


def bounding_box() -> Column:
    """Aggregate points into a `box` struct with four bounds and one extreme point per side (`outposts`)."""
    return expr("""
        struct(
            min(latitude) AS south, max(latitude) AS north, min(longitude) AS west, max(longitude) AS east,
            array(
                array(min(latitude), min_by(longitude, latitude)),
                array(max(latitude), max_by(longitude, latitude)),
                array(min_by(latitude, longitude), min(longitude)),
                array(max_by(latitude, longitude), max(longitude))
            ) AS outposts
        ) AS box""")


def compare_boxes(pairs: DataFrame) -> DataFrame:
    """Prune pairs whose `box` and `other_box` are too far apart, and set `touch` for those proven connected."""
    return (
        pairs.filter(_BOXES_WITHIN_RADIUS)
        .withColumn("touch", expr(_ANY_EXTREME_PAIR_WITHIN_RADIUS))
        .drop("box", "other_box")
    )


def filter_connected_pairs(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Filter cell `pairs` (`source`, `target`, `radius`) to those whose `points` are connected.

    Cells can hold any number of points, so this avoids a pairwise join of points. Instead it repeatedly
    subdivides the bounding boxes of pairs that are still unresolved. In the worst case, the loop
    terminates when each box contains a single distinct coordinate.
    """
    unresolved = pairs.selectExpr(
        "source",
        "target",
        "radius",
        "string(source) AS part",
        "string(target) AS other_part",
    )
    points = points.selectExpr("string(cell) AS part", "latitude", "longitude")
    connected_pairs = pairs.select("source", "target").limit(0)
    while not unresolved.isEmpty():
        unresolved_parts = materialize(
            unresolved.selectExpr("explode(array(part, other_part)) AS part").distinct()
        )
        points = materialize(
            _subdivide_boxes(lookup_join(points, unresolved_parts, "part", "semi"))
        )
        sub_boxes = materialize(points.groupBy("part", "piece").agg(bounding_box()))
        other_sub_boxes = sub_boxes.toDF("other_part", "other_piece", "other_box")
        candidate_pairs = materialize(
            compare_boxes(
                lookup_join(
                    lookup_join(unresolved, sub_boxes, "part"),
                    other_sub_boxes,
                    "other_part",
                )
            )
        )
        newly_connected = (
            candidate_pairs.filter("touch").select("source", "target").distinct()
        )
        connected_pairs = connected_pairs.unionByName(newly_connected)
        unresolved = lookup_join(
            candidate_pairs, newly_connected, ["source", "target"], "anti"
        ).selectExpr(
            "source", "target", "radius", "piece AS part", "other_piece AS other_part"
        )
        points = points.selectExpr("piece AS part", "latitude", "longitude")
    return connected_pairs


def _subdivide_boxes(points: DataFrame) -> DataFrame:
    """Subdivide the bounding box of each `part` and assign every point its sub-box id (`piece`)."""
    boxes = points.groupBy("part").agg(bounding_box())
    row = f"coalesce(floor({_SPLITS_PER_AXIS} * try_divide(latitude - box.south, box.north - box.south)), 0)"
    column = f"coalesce(floor({_SPLITS_PER_AXIS} * try_divide(longitude - box.west, box.east - box.west)), 0)"
    return lookup_join(points, boxes, "part").selectExpr(
        "part",
        f"concat(part, '/', {row}, ',', {column}) AS piece",
        "latitude",
        "longitude",
    )
