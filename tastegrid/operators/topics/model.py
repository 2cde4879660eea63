"""Base class and helpers for topic models: topic-term tables and per-sentence topic weights."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tastegrid.functions import text
from tastegrid.operators.topics.sentence_matrix import SparseRows
from tastegrid.operators.topics.vocabulary import Vocabulary, Weighting, sparse_entries
from tastegrid.sources.schemas import SENTENCE_KEY

TOPIC_COUNT = 10
SEED = 1

# Together with the vocabulary size limit, this bounds the size of the broadcast topic-term matrix.
MAX_TOPICS = 500

# Weights up to NEGLIGIBLE_WEIGHT are treated as zero; weights within _WEIGHT_TIE_TOLERANCE of each other are tied.
NEGLIGIBLE_WEIGHT = 1e-6
_WEIGHT_TIE_TOLERANCE = 1e-9


def check_topic_count(count: int) -> None:
    if not 1 <= count <= MAX_TOPICS:
        raise ValueError(f"a model needs from 1 to {MAX_TOPICS} topics, got {count}")


def get_topic_ids(topic_terms: DataFrame) -> list[int]:
    """Return the distinct topic IDs of a (`topic`, `term`, `weight`) table in ascending order."""
    topic_rows = (
        topic_terms.select("topic")
        .distinct()
        .orderBy("topic")
        .limit(MAX_TOPICS + 1)
        .collect()
    )
    if topic_rows:
        check_topic_count(len(topic_rows))
    return [row.topic for row in topic_rows]


def topic_matrix(
    topic_terms: DataFrame, vocabulary: Vocabulary
) -> tuple[list[int], np.ndarray]:
    """Collect the topic IDs and topic-term matrix, keeping only vocabulary terms to bound driver memory."""
    entry = when(text.is_known_term("term", vocabulary.terms), struct("weight", "term"))
    entries_by_topic = topic_terms.groupBy("topic").agg(sort_array(collect_set(entry)))
    topic_rows = entries_by_topic.orderBy("topic").limit(MAX_TOPICS + 1).collect()
    if topic_rows:
        check_topic_count(len(topic_rows))
    term_to_index = {term: index for index, term in enumerate(vocabulary.terms)}
    matrix = np.zeros((len(topic_rows), len(term_to_index)))
    for row, (_, entries) in zip(matrix, topic_rows, strict=True):
        for weight, term in entries:
            row[term_to_index[term]] = weight
    return [topic_id for topic_id, _ in topic_rows], matrix


@dataclass(frozen=True)
class TopicModel(ABC):
    """Base class for topic models. `matrix` has one row per ID in `topics` and one column per vocabulary term."""

    vocabulary: Vocabulary
    weighting: Weighting
    topics: list[int]
    matrix: np.ndarray

    @abstractmethod
    def with_weights(self, corpus: DataFrame) -> DataFrame:
        """Add a `topic_weights` array column in the order of `topics`, with negligible weights set to 0."""

    def topic_terms(self) -> DataFrame:
        """Return the topic-term matrix in long format, with columns `topic`, `term` and `weight`."""
        terms = self.vocabulary.terms
        columns = {
            "topic": pa.array(np.repeat(self.topics, len(terms)), pa.int32()),
            "term": pa.array(terms * len(self.topics), pa.string()),
            "weight": pa.array(self.matrix.ravel(), pa.float64()),
        }
        return self.vocabulary.table.sparkSession.createDataFrame(pa.table(columns))

    def with_heaviest_topic(self, corpus: DataFrame) -> DataFrame:
        """Apply `with_weights` and add the dominant `topic` and its `weight`, both null if no weight is positive.

        Ties go to the higher topic ID.
        """
        null_topic = lit(None).cast("int")
        candidates = [
            expr(
                f"if(topic_weights[{i}] >= weight - {_WEIGHT_TIE_TOLERANCE}, {topic_id}, NULL)"
            )
            for i, topic_id in enumerate(self.topics)
        ]
        return (
            self.with_weights(corpus)
            .withColumn("weight", expr("nullif(array_max(topic_weights), 0)"))
            .withColumn("topic", coalesce(*reversed(candidates), null_topic))
        )

    def weight_rows(self, corpus: DataFrame) -> DataFrame:
        """Return one row per sentence and `topic` with a positive `weight`."""
        weights = self.with_weights(corpus).select(
            *SENTENCE_KEY, self._by_topic(col("topic_weights"), "weight")
        )
        return weights.filter("weight > 0")

    def mean_weights(self, corpus: DataFrame, group_key: str) -> DataFrame:
        """Return each topic's `mean_weight` over the sentences in each `group_key` group, excluding null keys."""
        means = array(
            *(expr(f"avg(topic_weights[{i}])") for i in range(len(self.topics)))
        )
        return (
            self.with_weights(corpus.filter(col(group_key).isNotNull()))
            .groupBy(group_key)
            .agg(
                F.count("*").alias("sentence_count"),
                means.cast("array<double>").alias("means"),
            )
            .select(
                group_key, "sentence_count", self._by_topic(col("means"), "mean_weight")
            )
            .select(group_key, "topic", "sentence_count", "mean_weight")
        )

    def _by_topic(self, values: Column, value_name: str) -> Column:
        return inline(arrays_zip(lit(self.topics).cast("array<int>"), values)).alias(
            "topic", value_name
        )

    def _weighed_by(
        self,
        weight_fn: Callable[[SparseRows, np.ndarray], np.ndarray],
        corpus: DataFrame,
    ) -> DataFrame:
        """Add `topic_weights` by calling `weight_fn` with each sentence batch and the broadcast topic-term matrix."""
        broadcast_matrix = corpus.sparkSession.sparkContext.broadcast(self.matrix)

        @arrow_udf("array<double>")
        def topic_weights(indices: pa.Array, values: pa.Array) -> pa.Array:
            topic_count, vocab_size = broadcast_matrix.value.shape
            weights = weight_fn(
                SparseRows.of(indices, values, vocab_size), broadcast_matrix.value
            )
            weights[weights <= NEGLIGIBLE_WEIGHT] = 0
            offsets = np.arange(len(weights) + 1, dtype=np.int32) * topic_count
            return pa.ListArray.from_arrays(offsets, weights.ravel())

        vectors = self.vocabulary.vectorize(corpus, self.weighting)
        return vectors.withColumn(
            "topic_weights", topic_weights(*sparse_entries("vector"))
        ).drop("vector")
