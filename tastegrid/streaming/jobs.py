"""The streaming jobs by name, run on the tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.schemas import STREAM_SCHEMAS
from tastegrid.sources.tables import input_path, read_input, read_inputs
from tastegrid.streaming.alerts import ComplaintAlerts
from tastegrid.streaming.base import StreamJob
from tastegrid.streaming.review_totals import ReviewTotals
from tastegrid.streaming.reviews import CuisineFeeds, RequestFollowUps, SentenceOpinions
from tastegrid.streaming.scores import BusinessScores, RollingCuisineScores
from tastegrid.streaming.sources import read_stream, replay_as_stream

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "cuisine-feeds": CuisineFeeds,
    "sentence-opinions": SentenceOpinions,
    "request-follow-ups": RequestFollowUps,
    "review-totals": ReviewTotals,
    "business-scores": BusinessScores,
    "rolling-scores": RollingCuisineScores,
    "complaint-alerts": ComplaintAlerts,
}


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run a streaming job on the files that have arrived in its input folders since it last ran.

    Without an `interval` it stops when they are done, and its current result is returned.
    """
    job = STREAM_JOBS[name](spark, output, state_partitions)
    streams = [
        read_stream(
            spark, input_path(data_dir, table), STREAM_SCHEMAS[table], files_per_batch
        )
        for table in job.streamed_tables
    ]
    return _run_job(job, streams, data_dir, interval)


def run_replay(job: StreamJob, data_dir: str) -> DataFrame:
    """Run a new streaming job over whole stored tables, cut into several batches."""
    streams = [
        replay_as_stream(read_input(job.spark, data_dir, table), STREAM_SCHEMAS[table])
        for table in job.streamed_tables
    ]
    return _run_job(job, streams, data_dir, interval=None)


def _run_job(
    job: StreamJob, streams: list[DataFrame], data_dir: str, interval: str | None
) -> DataFrame:
    job.start(
        *streams,
        *read_inputs(job.spark, data_dir, *job.static_tables),
        interval=interval
    ).awaitTermination()
    return job.read()
