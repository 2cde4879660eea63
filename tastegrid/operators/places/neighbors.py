"""Exact k-nearest-neighbor search on the globe, at a cost that does not grow with point density.

Joining on a single grid sized to the search distance would pair all businesses in a city center. Instead,
each business gets an upper bound on its k-th neighbor distance and searches a grid of matching resolution.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    lead,
    least,
    lit,
    log,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
)

from tastegrid.functions.geometry import (
    chord_km,
    distance_km,
    is_valid_coordinate,
    position,
)
from tastegrid.functions.ties import round_for_comparison
from tastegrid.operators.places.cubes import (
    AXES,
    CUBE_COLUMNS,
    explode_nearby_cubes,
    with_cube_index,
)
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import materialize, materialize_measured

# Distances in kilometers that agree to this many decimal places are tied. The search radius is
# padded slightly to include every tied neighbor.
_TIE_DECIMALS = 6
_MARGIN_KM = 2 * 10**-_TIE_DECIMALS

# Ratio of cube sizes between consecutive grid levels.
_GRID_RATIO = 4.0

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def nearest_neighbors(
    businesses: DataFrame, k: int = 5, max_km: float = 5.0
) -> DataFrame:
    """Return each business's `k` nearest neighbors within `max_km`, ranked by distance and then by id."""
    points = businesses.filter(
        is_valid_coordinate(col("latitude"), col("longitude"))
    ).select("business_id", *_COORDINATE_COLUMNS)
    # Among businesses with identical coordinates, only the k + 1 smallest ids can be neighbors.
    # Every larger id has the same neighbors as the last of these, which serves as their representative.
    candidates = materialize(
        top_k(points, _COORDINATE_COLUMNS, ["business_id"], k + 1)
        .withColumnRenamed("rank", "turn")
        .withColumns(position(col("latitude"), col("longitude")))
    )
    pairs = _find_candidate_pairs(candidates, k, max_km).filter(
        col("distance_km") <= max_km
    )
    order_by = [round_for_comparison("distance_km", _TIE_DECIMALS), "neighbor_id"]
    neighbors = materialize(
        top_k(pairs, ["business_id"], order_by, k).select(
            "business_id", "rank", "neighbor_id", "distance_km"
        )
    )

    representatives = candidates.filter(col("turn") == k + 1).select(
        "business_id", *_COORDINATE_COLUMNS
    )
    shared_neighbors = lookup_join(
        neighbors, representatives, "business_id"
    ).withColumnRenamed("business_id", "stand_in")
    propagated_neighbors = lookup_join(
        points, shared_neighbors, _COORDINATE_COLUMNS
    ).filter("business_id > stand_in")
    return neighbors.unionByName(propagated_neighbors.select(*neighbors.columns))


def _find_candidate_pairs(candidates: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return (`business_id`, `neighbor_id`) pairs that form a superset of each business's `k` nearest neighbors."""
    query_points, metrics = materialize_measured(
        _with_search_radius(candidates, k, max_km).withColumn(
            "grid", ceil(log(_GRID_RATIO, 2 * col("reach")))
        ),
        grids=collect_set("grid"),
    )
    cube_size = F.pow(_GRID_RATIO, "grid")
    query_cubes = explode_nearby_cubes(query_points, col("reach"), cube_size)
    candidates_per_grid = candidates.withColumn(
        "grid", explode(lit(list(metrics["grids"])).cast("array<bigint>"))
    )
    indexed_candidates = with_cube_index(candidates_per_grid, cube_size).selectExpr(
        "grid",
        *CUBE_COLUMNS,
        "business_id AS neighbor_id",
        "struct(x, y, z, latitude, longitude) AS other",
    )
    distance = distance_km(
        *(
            col(name)
            for name in [*_COORDINATE_COLUMNS, "other.latitude", "other.longitude"]
        )
    )
    return (
        lookup_join(
            indexed_candidates, materialize(query_cubes), ["grid", *CUBE_COLUMNS]
        )
        .filter(
            (_chord_distance(col("other")) <= col("reach"))
            & (col("business_id") != col("neighbor_id"))
        )
        .select("business_id", "neighbor_id", distance.alias("distance_km"))
    )


def _with_search_radius(candidates: DataFrame, k: int, max_km: float) -> DataFrame:
    """Add the search radius (`reach`), an upper bound on the chord distance to the k-th nearest neighbor.

    Any k other points give such a bound, and adjacent points in Z-order give a tight one.
    """
    z_order_columns = ["coarse_code", "fine_code"]
    partitioned = (
        candidates.withColumns(
            {"coarse_code": _morton_code(2**7), "fine_code": _morton_code(2**28)}
        )
        .repartitionByRange(*z_order_columns)
        .withColumn("stretch", spark_partition_id())
    )
    window = Window.partitionBy("stretch").orderBy(*z_order_columns)
    offsets = [offset for offset in range(-k, k + 1) if offset != 0]
    adjacent = {
        f"beside_{i}": lead(struct(*AXES), offset).over(window)
        for i, offset in enumerate(offsets)
    }
    distances = array(
        *(least(_chord_distance(col(name)), lit(chord_km(max_km))) for name in adjacent)
    )
    search_radius = sort_array(distances)[k - 1] + _MARGIN_KM
    return partitioned.withColumns(adjacent).select(
        "business_id", *_COORDINATE_COLUMNS, *AXES, search_radius.alias("reach")
    )


def _morton_code(steps_per_km: int) -> Column:
    """Interleave the lowest 21 bits of x, y and z. Parsing binary digits as octal spaces them three bits apart."""
    spread_bits = [
        f"bigint(conv(bin(pmod(floor({axis} * {steps_per_km}), {2**21})), 8, 10))"
        for axis in AXES
    ]
    return expr(
        " | ".join(f"shiftleft({bits}, {i})" for i, bits in enumerate(spread_bits))
    )


def _chord_distance(other: Column) -> Column:
    deltas = [other[axis] - col(axis) for axis in AXES]
    return sqrt(sum(delta * delta for delta in deltas))
