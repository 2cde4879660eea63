"""Skew-safe joins between a large fact table and a lookup table.

The lookup is broadcast if it is within the size threshold. Otherwise both sides are shuffled, with the hot
keys salted. Adaptive query execution alone is not enough: it does not split a skewed join when one side is an
aggregate on the join key, which is the usual case here.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tastegrid.scale.scratch import materialize, materialize_with_count

BROADCAST_BYTES_SETTING = "spark.tastegrid.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.tastegrid.hotKeyRows"

_DEFAULTS = {BROADCAST_BYTES_SETTING: 16 * 2**20, HOT_KEY_ROWS_SETTING: 250_000}

# The sample used to detect hot keys is sized so that each is expected to appear at least this many times.
_HOT_KEY_SAMPLE_HITS = 200

# Caps the broadcast list of hot keys. Any key left out accounts for under 1/10,000 of the fact rows.
_MAX_HOT_KEYS = 10_000

# Spark reports a size in the exabytes for a source without statistics.
_UNKNOWN_SIZE_BYTES = 2**50


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a `lookup` that has few rows per key. `how` is inner, left, semi or anti."""
    return JoinKey(facts, on).join(facts, lookup, how)


def prefiltered_lookup_join(
    batch: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` on a small batch, first filtering a large lookup to the batch's keys to avoid shuffling it."""
    if not fits_broadcast(lookup):
        lookup = lookup_join(lookup, batch.select(on).distinct(), on, "semi")
    return lookup_join(batch, lookup, on, how)


def block_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = 500
) -> DataFrame:
    """Run a skew-safe many-to-many inner join.

    Each key's left rows are hashed into blocks, and its right rows are replicated to every block. This spreads
    the output of one key over many tasks.
    """
    block_counts = left.groupBy(*on).agg(
        ceil(F.count("*") / block_rows).alias("_blocks")
    )
    block_counts = materialize(block_counts.filter("_blocks > 1"))
    block_id = pmod(xxhash64(*left.columns), "_blocks")
    left, right = (
        lookup_join(side, block_counts, on, "left").fillna({"_blocks": 1})
        for side in (left, right)
    )
    right = right.withColumn("_block", expr("explode(sequence(0, _blocks - 1))")).drop(
        "_blocks"
    )
    return (
        left.withColumn("_block", block_id)
        .join(right, [*on, "_block"])
        .drop("_block", "_blocks")
    )


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes.

    The estimate ignores filters and grouping, so it tends to be too high. The exception
    is `explode`: materialize an exploded DataFrame before calling this.
    """
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's source files and local relations, ignoring sources of unknown size."""
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimated_bytes(frame) <= _get_int_setting(frame, BROADCAST_BYTES_SETTING)


class JoinKey:
    """A fact table's join key, with lazily computed and cached hot key counts.

    Reuse an instance for a table that is joined several times in a row or in a loop. `lookup_join` would
    recount the keys on every call, recomputing the earlier joins to do so.

    Each fact row counts as `row_weight` rows towards the hot key threshold.
    """

    def __init__(
        self, facts: DataFrame, on: str | Sequence[str], row_weight: int = 1
    ) -> None:
        self._facts = facts
        self._row_weight = row_weight
        self.columns = [on] if isinstance(on, str) else list(on)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the fact table, or a DataFrame derived from it, to `lookup`. Uses a broadcast join if possible."""
        if not fits_broadcast(lookup):
            # The estimate may be too high. Materialize the lookup to get its actual size.
            lookup = materialize(lookup)
            if not fits_broadcast(lookup):
                return self.shuffle_join(df, lookup, how)
        return df.join(broadcast(lookup), self.columns, how)

    def shuffle_join(
        self, df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join with hot keys salted and no broadcast attempt. Use for a lookup that grows with the fact table."""
        if self._hot_keys is None:
            return df.join(lookup, self.columns, how)
        df, lookup = (self._with_salt_count(side) for side in (df, lookup))
        # Salt by input partition ID rather than randomly, so a row gets the same salt when its task is retried.
        df = df.withColumn("_salt", spark_partition_id() % col("_salts")).drop("_salts")
        lookup = lookup.withColumn(
            "_salt", expr("explode(sequence(0, _salts - 1))")
        ).drop("_salts")
        return df.join(lookup, [*self.columns, "_salt"], how).drop("_salt")

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        """Split the fact table into regular and hot key rows. The second result is None if there are no hot keys."""
        if self._hot_keys is None:
            return self._facts, None
        return self._join_hot_keys(self._facts, "anti"), self._join_hot_keys(
            self._facts, "semi"
        )

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The keys, including null, with too many rows for one task, and the salt count for each."""
        rows_per_task = (
            _get_int_setting(self._facts, HOT_KEY_ROWS_SETTING) / self._row_weight
        )
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / rows_per_task)
        max_salts = 4 * int(
            self._facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_keys, count = materialize_with_count(
            self._facts.select(*self.columns)
            .sample(fraction, seed=0)
            .groupBy(*(col(name).alias(f"_hot_{name}") for name in self.columns))
            .agg(
                ceil(F.count("*") / (fraction * rows_per_task))
                .cast("int")
                .alias("_salts")
            )
            .filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(_MAX_HOT_KEYS)
            .withColumn("_salts", least("_salts", lit(max_salts)))
        )
        return hot_keys if count else None

    def _join_hot_keys(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = [
            col(name).eqNullSafe(col(f"_hot_{name}")) for name in self.columns
        ]
        return df.join(broadcast(self._hot_keys), join_condition, how)

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        return (
            self._join_hot_keys(df, "left")
            .drop(*(f"_hot_{name}" for name in self.columns))
            .fillna({"_salts": 1})
        )


def _get_int_setting(frame: DataFrame, name: str) -> int:
    return int(frame.sparkSession.conf.get(name, str(_DEFAULTS[name])))
