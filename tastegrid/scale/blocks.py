"""Apply Arrow transformations to large blocks of rows with bounded memory usage."""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# With Spark's default batch size, a block has up to half a million rows.
_BATCHES_PER_BLOCK = 50


def map_blocks(
    df: DataFrame, transform: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Split each partition into blocks of rows and apply `transform` to each block independently."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
            yield from transform(pa.Table.from_batches(block_batches)).to_batches()

    return df.mapInArrow(transform_partition, schema)
