"""Running totals that avoid sorting an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tastegrid.scale.scratch import materialize


def with_exclusive_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order: Sequence[str],
    within: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Add a column per entry in `amounts` with its sum over the preceding rows of the same `within` group.

    Rows are range-partitioned, so a large group spans many tasks. Only a partition's first group can have
    started in an earlier partition, so the table of offsets has at most one row per partition.
    `df` is read twice. Nulls sort first, null amounts count as zero, and ties are ordered arbitrarily.

    Set `small_groups` only if every group fits in one task. That mode needs just one read and one shuffle.
    """

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    if small_groups:
        window = preceding_window(within, order)
        return df.withColumns(
            {
                name: zeroifnull(F.sum(amount).over(window))
                for name, amount in amounts.items()
            }
        )

    temp_cols = {name: f"_amount_{i}" for i, name in enumerate(amounts)}
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order)
        .withColumns({temp_cols[name]: amount for name, amount in amounts.items()})
        .withColumns(
            {"_range": spark_partition_id(), "_group": struct(lit(0), *within)}
        )
    )

    offset_window = preceding_window(["_group"], ["_range"])
    local_window = preceding_window(["_range", "_group"], order)
    offsets_df = (
        partitioned_df.groupBy("_range", "_group")
        .agg(*(F.sum(col).alias(col) for col in temp_cols.values()))
        .withColumn(
            "_carried",
            struct(
                *(
                    F.sum(col).over(offset_window).alias(col)
                    for col in temp_cols.values()
                )
            ),
        )
        .withColumn("_continued", count("*").over(offset_window) > 0)
        .filter("_continued")
        .select("_range", "_group", "_carried")
    )
    totals = (
        (zeroifnull(col) + zeroifnull(F.col("_carried")[col])).alias(name)
        for name, col in temp_cols.items()
    )
    return (
        partitioned_df.withColumns(
            {col: F.sum(col).over(local_window) for col in temp_cols.values()}
        )
        .join(broadcast(offsets_df), ["_range", "_group"], "left")
        .select(*df.columns, *totals)
    )


def with_exclusive_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running total of one integer `weight`. A weight of 1 gives 0-based row numbers."""
    return with_exclusive_running_totals(df, {name: weight.cast("long")}, order, within)
