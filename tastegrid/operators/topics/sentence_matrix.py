"""Distributed sentence-term matrix X, and the aggregation passes used to fit topic models to it.

Each pass broadcasts the topic-term matrix, whose size is bounded by the vocabulary. Tasks compute partial
sums per partition in NumPy, and Spark aggregates them for the next update. Sentences stay on the executors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.operators.topics.vocabulary import Vocabulary, Weighting, sparse_entries
from tastegrid.scale.scratch import materialize_measured


@dataclass(frozen=True)
class SparseRows:
    """An Arrow batch of sparse vectors in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, indices: pa.ListArray, values: pa.ListArray, column_count: int
    ) -> "SparseRows":
        rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
        return cls(
            (len(indices), column_count),
            rows,
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def only(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by `row_mask`, reindexed from 0."""
        entry_mask = row_mask[self.rows]
        new_indices = np.cumsum(row_mask) - 1
        shape = int(row_mask.sum()), self.shape[1]
        return SparseRows(
            shape,
            new_indices[self.rows[entry_mask]],
            self.columns[entry_mask],
            self.values[entry_mask],
        )

    def sum_by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum a (topics, entries) array by row index, returning a (rows, topics) array."""
        return _sum_by_group(self.rows, values, self.shape[0])

    def sum_by_column(self, values: np.ndarray) -> np.ndarray:
        """Sum a (topics, entries) array by column index, returning a (columns, topics) array."""
        return _sum_by_group(self.columns, values, self.shape[1])


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, group_count: int
) -> np.ndarray:
    sums = np.zeros((len(values), group_count))
    for topic, topic_values in enumerate(values):
        sums[topic] = np.bincount(group_ids, topic_values, group_count)
    return sums.T


# Takes distinct rows, their occurrence counts and the topic-term matrix. Returns a matrix with a column per topic.
BatchAggregator = Callable[[SparseRows, np.ndarray, np.ndarray], np.ndarray]


class SentenceMatrix:
    """X, materialized as deduplicated rows with counts. `covered_count` counts sentences with a vocabulary term."""

    def __init__(
        self, corpus: DataFrame, vocabulary: Vocabulary, weighting: Weighting
    ) -> None:
        self.vocabulary = vocabulary
        self.weighting = weighting
        self._rows, metrics = materialize_measured(
            vocabulary.vectorize(corpus, weighting)
            .groupBy(*sparse_entries("vector"))
            .count(),
            squared_norm=expr(
                "coalesce(sum(count * aggregate(values, 0D, (sum, x) -> sum + x * x)), 0)"
            ),
            covered_count=expr("coalesce(sum(if(size(values) > 0, count, 0)), 0)"),
        )
        self.squared_norm: float = metrics["squared_norm"]
        self.covered_count: int = metrics["covered_count"]

    def add_up(
        self, aggregate_batch: BatchAggregator, topics: np.ndarray, line_count: int
    ) -> np.ndarray:
        """Apply `aggregate_batch` to every batch in one pass and sum the results, each with `line_count` rows."""
        topic_count, vocab_size = topics.shape
        topic_cols = [f"topic_{i}" for i in range(topic_count)]
        broadcast_topics = self._rows.sparkSession.sparkContext.broadcast(topics)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((line_count, topic_count))
            for batch in batches:
                rows = SparseRows.of(batch["indices"], batch["values"], vocab_size)
                sums += aggregate_batch(
                    rows, batch["count"].to_numpy(), broadcast_topics.value
                )
            nonzero_rows = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [nonzero_rows, *sums[nonzero_rows].T], ["line", *topic_cols]
            )

        schema = ", ".join(["line bigint", *(f"{name} double" for name in topic_cols)])
        aggregated = (
            self._rows.mapInArrow(aggregate_partition, schema)
            .groupBy("line")
            .sum(*topic_cols)
            .toArrow()
        )
        broadcast_topics.destroy()
        total = np.zeros((line_count, topic_count))
        total[aggregated["line"].to_numpy()] = np.column_stack(aggregated.columns[1:])
        return total
