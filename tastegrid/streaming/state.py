"""Keyed state backed by Spark's state store. Each micro-batch reads and writes only the keys it contains."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    greatest,
    inline,
    least,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

# Called per key: (current state or None, non-key values of the new rows) -> (new state, output rows).
# All inputs and outputs must be JSON-serializable.
StateUpdateFn = Callable[[Any, list[list]], tuple[Any, list[tuple]]]


def with_previous_values(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the current (`new`) and previous (`old`) non-key values for each update of a streaming aggregation.

    This lets a downstream aggregation retract the old value. `old` is null on a key's first update. A key's value
    must be non-decreasing under struct ordering, which holds if its first field is a count or it is a maximum.

    An aggregation by `keys` emits one row per updated key per batch, so counting these rows gives a revision
    number. The latest even and latest odd revisions are the two most recent. Everything runs in the JVM, with
    constant state per key.
    """
    value = struct(*updates.drop(*keys).columns)
    revisions = updates.groupBy(*keys).agg(
        count("*").alias("revision"), F.max(value).alias("value")
    )
    even, odd = (
        F.max(when(col("revision") % 2 == parity, col("value"))) for parity in (0, 1)
    )
    previous_value = when(even.isNotNull(), least(even, odd))
    return revisions.groupBy(*keys).agg(
        previous_value.alias("old"), greatest(even, odd).alias("new")
    )


def pre_aggregate(
    stream: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Partially aggregate by `keys` within each Arrow batch, so hot keys send fewer rows to the stateful operator.

    `aggregates` maps each non-key column to 'sum', 'min' or 'max'.
    """
    keys, columns = list(keys), [*keys, *aggregates]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(list(aggregates.items()))
            )
            yield from aggregated.rename_columns(columns).to_batches()

    return stream.select(*columns).mapInArrow(
        aggregate_batches, stream.select(*columns).schema.toNullable()
    )


def with_keyed_state(
    stream: DataFrame,
    keys: Sequence[str],
    update_fn: StateUpdateFn,
    output_schema: str,
    mode: str = "append",
) -> DataFrame:
    """Apply the stateful `update_fn` per key. Output rows have the `keys` columns followed by `output_schema`.

    Spark builds a pandas Series per column per key, which costs far more than the update itself. To limit that
    overhead, keys, input rows and results are each serialized into a single JSON column.
    """
    schema = StructType(
        [*stream.select(*keys).schema, *StructType.fromDDL(output_schema)]
    )

    def update_state(
        json_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        input_rows = [
            list(json.loads(row).values()) for pdf in pdfs for row in pdf["row"]
        ]
        new_state, output_rows = update_fn(
            json.loads(*state.get) if state.exists else None, input_rows
        )
        state.update((json.dumps(new_state),))
        if output_rows:
            key_values = json.loads(*json_key).values()
            records = [
                dict(zip(schema.names, (*key_values, *row), strict=True))
                for row in output_rows
            ]
            yield pd.DataFrame({"rows": [json.dumps(records)]})

    def serialize(columns: Sequence[str]) -> Column:
        return to_json(struct(*columns), {"ignoreNullFields": "false"})

    grouped = stream.select(
        serialize(keys).alias("key"), serialize(stream.drop(*keys).columns).alias("row")
    ).groupBy("key")
    results = grouped.applyInPandasWithState(
        update_state, "rows string", "state string", mode, GroupStateTimeout.NoTimeout
    )
    return results.select(
        inline(from_json("rows", ArrayType(schema), {"mode": "FAILFAST"}))
    )
