"""Rankings and row IDs that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tastegrid.scale.scratch import materialize


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`. `order_by` must break all ties.

    Spark applies a small rank limit to each input partition before the shuffle, so the final task for a
    skewed group receives at most `k` rows per partition. This function adds that step for larger limits.
    """

    def rank_and_limit(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_part", spark_partition_id()), [*group_cols, "_part"]
        ).drop("_part")
    return rank_and_limit(df, group_cols)


def with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique bigint ID to each row, and materialize the result so that the IDs are stable."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))
