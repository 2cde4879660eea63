"""What every streaming job has in common."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastegrid.streaming.sinks import Checkpoint, ChainedQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one `output` directory."""

    # Input table names, in the order that `start` expects them.
    streamed_tables: ClassVar[Sequence[str]]
    static_tables: ClassVar[Sequence[str]] = ()

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ) -> None:
        self.spark = spark
        self.output = output
        self.checkpoint = Checkpoint(f"{output}/checkpoint", state_partitions)

    @abstractmethod
    def start(
        self, *tables: DataFrame, interval: str | None = None
    ) -> StreamingQuery | ChainedQuery:
        """Start or resume the job, given its streaming inputs followed by its static inputs.

        With a trigger `interval`, such as '1 minute', it keeps running. Without one it stops once all available
        input has been processed.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last committed batch. The job does not need to be running."""
