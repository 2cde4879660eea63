"""Streaming sinks: start a query that writes to Parquet files, a single table, or a multi-table batch handler."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastegrid.scale.scratch import materialize, scratch_scope
from tastegrid.sources import files
from tastegrid.streaming.batch_table import BatchTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check rejects chained stateful operators, as a watermark could drop rows between them. No job uses one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

# Prevents a query that starts before the cluster scales up from being locked into one or two state partitions.
_MIN_STATE_PARTITIONS = 8


class Checkpoint(NamedTuple):
    """A query's checkpoint location and state partition count, which is fixed for the lifetime of the stream.

    `state_partitions` defaults to the session's shuffle partitions if set, otherwise to the current core count.
    """

    path: str
    state_partitions: int | None = None

    def within(self, name: str) -> "Checkpoint":
        """Return a checkpoint in the `name` subfolder, for one query of a multi-query job."""
        return self._replace(path=f"{self.path}/{name}")


class ChainedQuery(NamedTuple):
    """Two running queries that are awaited and stopped together. The second consumes the output of the first."""

    first: StreamingQuery
    second: StreamingQuery

    def awaitTermination(self) -> None:
        """Block until the first query terminates and the second catches up. Raise if either fails."""
        try:
            while self.second.isActive and not self.first.awaitTermination(1):
                continue
            self.second.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self:
            query.stop()


def append_to_files(
    stream: DataFrame, folder: str, checkpoint: Checkpoint, interval: str | None
) -> StreamingQuery:
    """Append the stream to a Parquet folder. Without a trigger `interval`, process all available input and stop."""
    writer = stream.writeStream.format("parquet").option("path", folder)
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def append_updates(
    stream: DataFrame, folder: str, checkpoint: Checkpoint, interval: str | None
) -> StreamingQuery:
    """Like `append_to_files`, but for streaming aggregations, which Spark's file sink does not support.

    Read the output from `folder/batch-*`. Each batch is staged and then renamed, so readers never see a partial
    batch and replayed batches are skipped.
    """
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_system, batch_path = files.resolve_hadoop_path(
            spark, f"{folder}/batch-{batch_id}"
        )
        if file_system.exists(batch_path):
            # A replayed batch must still be consumed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        batch_df.write.parquet(staging_path)
        if not file_system.rename(
            files.resolve_hadoop_path(spark, staging_path)[1], batch_path
        ):
            raise OSError(f"could not publish batch {batch_id} in {folder}")

    return _start_query(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        checkpoint,
        interval,
    )


def write_to_table(
    stream: DataFrame,
    table: BatchTable,
    checkpoint: Checkpoint,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    removed: Column | None = None,
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and write it to `table`. Rows matching `removed` delete their key."""

    @scratch_scope()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A batch replayed after a restart must still be consumed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(transform(batch_df), batch_id, removed=removed)

    return _start_query(
        table.spark,
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        checkpoint,
        interval,
    )


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: Checkpoint,
    interval: str | None,
) -> StreamingQuery:
    """Call `batch_fn` with each micro-batch and its ID. The last batch may be replayed after a restart.

    The batch is materialized first, so the streaming state advances exactly once no matter how often
    `batch_fn` reads it, and `batch_fn` runs with adaptive query execution like any batch job.
    """
    spark = stream.sparkSession

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(materialize(batch_df, spark), batch_id)

    return _start_query(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: Checkpoint,
    interval: str | None,
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start. Values set by the caller take precedence over the defaults.
    num_partitions = str(
        max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    )
    defaults = {**_STATE_SETTINGS, _SHUFFLE_PARTITIONS_SETTING: num_partitions}
    session_settings = {name: spark.conf.get(name, None) for name in defaults}
    query_settings = {
        name: session_settings[name] or value for name, value in defaults.items()
    }
    if checkpoint.state_partitions:
        query_settings[_SHUFFLE_PARTITIONS_SETTING] = str(checkpoint.state_partitions)
    try:
        _apply_settings(spark, query_settings)
        return writer.option("checkpointLocation", checkpoint.path).start()
    finally:
        _apply_settings(spark, session_settings)


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
