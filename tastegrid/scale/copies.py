"""Skew-safe deduplication for data in which one row may have many duplicates."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, broadcast, col, lit, pmod, xxhash64

from tastegrid.scale.joins import fits_broadcast, source_bytes
from tastegrid.scale.scratch import materialize_with_count

# Limits the shuffle metadata that the driver tracks. Past this cap, each task processes more data instead.
_MAX_TASKS = 100_000

# Consecutive parts of a parent record to colocate in one task. Records with more parts span several tasks.
# Streaming state depends on this value.
_PARTS_PER_GROUP = 32


def deduplicate(
    df: DataFrame,
    key_cols: Sequence[str],
    bytes_per_task: int | None = None,
    part_number: str | None = None,
) -> DataFrame:
    """Return one row per key of a batch or streaming DataFrame. Rows with the same key must be identical.

    In batch mode, Spark drops most duplicates before the shuffle. In streaming mode it would send them all to
    one task, so each Arrow batch is deduplicated first.

    Set `bytes_per_task` for rows that expand significantly downstream. A batch input larger than that per core gets
    the same map-side deduplication, and is repartitioned to about one task per `bytes_per_task` of source files.

    `part_number` names a key column that indexes the parts of a parent record, such as the sentences of a review.
    Streams colocate these parts, so their shared values compress in the shuffle and can be partially aggregated.
    """
    key_cols = list(key_cols)
    num_tasks = (
        estimate_task_count(df, bytes_per_task)
        if bytes_per_task and not df.isStreaming
        else None
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(key_cols)
                .append_column("row", pa.array(np.arange(len(batch))))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    if df.isStreaming or num_tasks:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    if df.isStreaming and part_number:
        return _deduplicate_stream_parts(df, key_cols, part_number)
    return (df.repartition(num_tasks, *key_cols) if num_tasks else df).dropDuplicates(
        key_cols
    )


def _deduplicate_stream_parts(
    stream_df: DataFrame, key_cols: list[str], part_number: str
) -> DataFrame:
    """Deduplicate a stream while keeping each group of consecutive parts in one partition.

    Streaming state is always hash-partitioned by the full key, but the hash ignores nulls. Encoding a part's offset
    in its group as an array of that many nulls keeps the keys distinct without changing their partition.
    """
    offset = pmod(part_number, lit(_PARTS_PER_GROUP)).cast("int")
    position_cols = {
        "_pack": col(part_number) - offset,
        "_place": array_repeat(lit(None).cast("boolean"), offset),
    }
    parent_key_cols = [name for name in key_cols if name != part_number]
    return (
        stream_df.withColumns(position_cols)
        .dropDuplicates([*parent_key_cols, *position_cols])
        .drop(*position_cols)
    )


def drop_rare_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a wide stored table that is expected to have few or no duplicates.

    Key hashes are counted first, and only rows with a duplicate hash are shuffled and compared by key.
    Falls back to `deduplicate` on all rows if there are too many duplicate hashes to broadcast.
    """
    key_hash = xxhash64(*key_cols)
    dup_hashes, count = materialize_with_count(
        df.groupBy(key_hash.alias("_hash")).count().filter("count > 1").drop("count")
    )
    if not count:
        return df
    if not fits_broadcast(dup_hashes):
        return deduplicate(df, key_cols)
    unique_df, candidates_df = (
        df.join(broadcast(dup_hashes), key_hash == dup_hashes["_hash"], how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(deduplicate(candidates_df, key_cols))


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int | None:
    """Estimate a task count from the source size, rounded up to a multiple of the core count.

    Returns at most `_MAX_TASKS`, or None if one task per core is enough.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(source_bytes(df) / (bytes_per_task * num_cores))
    return min(tasks_per_core * num_cores, _MAX_TASKS) if tasks_per_core > 1 else None
