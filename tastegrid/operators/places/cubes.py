"""A 3D grid index that turns a distance join into an equi-join.

Rows need the x, y and z columns from `functions.geometry.position`. One side of the join is keyed by
its containing cube; the other is exploded to every cube that its search sphere may intersect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

AXES = ["x", "y", "z"]
CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]


def with_cube_index(df: DataFrame, cube_size: Column) -> DataFrame:
    """Add the `CUBE_COLUMNS` that identify the cube containing each row."""
    return df.withColumns(
        {name: floor(col(axis) / cube_size) for axis, name in zip(AXES, CUBE_COLUMNS)}
    )


def explode_nearby_cubes(
    df: DataFrame, search_radius: Column, cube_size: Column
) -> DataFrame:
    """Explode each row to the cubes within `search_radius`: at most eight if `cube_size` is twice the radius."""
    for axis, name in zip(AXES, CUBE_COLUMNS):
        first = floor((col(axis) - search_radius) / cube_size)
        last = floor((col(axis) + search_radius) / cube_size)
        df = df.withColumn(name, explode(sequence(first, last)))
    return df
