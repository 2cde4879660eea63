"""Streaming sources: read a Parquet folder as a stream, or replay a stored table as one."""

import math

from pyspark.sql import DataFrame, SparkSession

from tastegrid.scale.scratch import create_scratch_folder

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `folder` with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    df: DataFrame, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a DataFrame as a stream of roughly `num_batches` micro-batches, e.g. for a backfill.

    The data is copied, without a shuffle, into files that each hold at most one batch of rows.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).mode(
        "append"
    ).parquet(folder)
    file_count = len(spark.read.schema(schema).parquet(folder).inputFiles())
    return read_stream(
        spark,
        folder,
        schema,
        files_per_batch=max(1, math.ceil(file_count / num_batches)),
    )
