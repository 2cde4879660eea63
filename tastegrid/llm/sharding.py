"""Sharding that preserves the corpus's source mixture, using proportional stratified interleaving.

Rows are shuffled and ranked within each source. Dividing the rank by the source's size spreads them evenly
between 0 and 1, and sorting all rows by that fraction interleaves the sources proportionally. Any contiguous
range therefore has the same mixture as the corpus, including each shard and each range of slots within one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tastegrid.llm.frames import columns_except
from tastegrid.scale.joins import JoinKey, lookup_join
from tastegrid.scale.running import with_exclusive_running_total
from tastegrid.scale.scratch import materialize, materialize_with_count

_SHARD_COLUMNS = ("shard", "slot")


def assign_shards(
    df: DataFrame, num_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add `shard` (zero-based) and `slot` (consecutive position in the shard), replacing columns of those names.

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. A null source is
    treated as a separate source. Every row gets its own slot, including duplicates. The result depends only
    on the rows and the seed, not on their order or partitioning. Empty input gives an empty result.

    Assignments are computed on row fingerprints, so the full rows are shuffled only once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    wrapped = df.select(
        col(source_col).alias("source"),
        struct(*columns_except(df, _SHARD_COLUMNS)).alias("row"),
    )
    keyed = wrapped.withColumns(_fingerprints(wrapped, seed))
    assignments = materialize(_compute_shard_slots(keyed.drop("row"), num_shards, seed))
    join_keys = ["draw", "check"]
    # Duplicate rows are identical, so one of them can be joined to all of their slots.
    joined = JoinKey(assignments, join_keys).shuffle_join(
        assignments, keyed.dropDuplicates(join_keys)
    )
    return joined.select("row.*", *_SHARD_COLUMNS)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write rows as Parquet under `shard=N`. Reading a shard's files in name order gives its rows in slot order."""
    sharded_df.repartitionByRange(*_SHARD_COLUMNS).sortWithinPartitions(
        *_SHARD_COLUMNS
    ).write.partitionBy("shard").parquet(folder)


def _fingerprints(wrapped: DataFrame, seed: int) -> dict[str, Column]:
    """Return two hash columns that together identify a row. The first is also its random sort key."""
    fields = [
        col("source"),
        *(col("row")[name] for name in wrapped.schema["row"].dataType.names),
    ]
    hash_inputs = [
        expr for field in fields for expr in (field.isNull(), field.cast("string"))
    ]
    return {
        name: xxhash64(lit(name), lit(seed), *hash_inputs) for name in ("draw", "check")
    }


def _compute_shard_slots(keys: DataFrame, num_shards: int, seed: int) -> DataFrame:
    keys, row_count = materialize_with_count(
        keys.withColumn("copy", monotonically_increasing_id())
    )
    keys = keys.withColumn("source", struct("source"))
    with_source_size = lookup_join(
        keys, keys.groupBy("source").agg(count("*").alias("size")), "source"
    )
    ranked = with_exclusive_running_total(
        with_source_size,
        "rank",
        lit(1),
        order=["draw", "check", "copy"],
        within=["source"],
    )

    # Each source gets its own offset. With a shared offset, all tiny sources would land in the same shard.
    offset = pmod(xxhash64(lit(seed), "source"), 2**30) / 2**30
    scaled = ranked.select(
        "draw",
        "check",
        "copy",
        ((col("rank") + offset) / col("size")).alias("fraction"),
    )
    ordered = with_exclusive_running_total(
        materialize(scaled),
        "position",
        lit(1),
        order=["fraction", "draw", "check", "copy"],
    )
    return ordered.withColumn(
        "shard", F.expr(f"position * {num_shards} div {max(row_count, 1)}")
    ).selectExpr(
        "draw",
        "check",
        "int(shard) AS shard",
        f"position - (shard * {row_count} + {num_shards - 1}) div {num_shards} AS slot",
    )
