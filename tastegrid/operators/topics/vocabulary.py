"""Vocabulary fitting and sentence vectorization for topic modelling."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, desc, expr, inline, unwrap_udt

from tastegrid.functions import text
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.scratch import materialize, materialize_measured
from tastegrid.sources.schemas import SENTENCE_KEY

Weighting = Literal["tfidf", "counts"]


@dataclass(frozen=True)
class VocabularyLimits:
    """Document frequency thresholds and maximum vocabulary size.

    A term must occur in at least `min_sentences` sentences and at most a `max_share` fraction of all sentences.
    The `max_terms` most frequent qualifying terms are kept.
    """

    min_sentences: int = 50
    max_share: float = 0.75
    max_terms: int = 20_000


def deduplicate_sentences(sentences: DataFrame) -> DataFrame:
    """Deduplicate by sentence key. Rows that share a key must be identical."""
    return sentences.dropDuplicates(SENTENCE_KEY)


def with_documents(sentences: DataFrame) -> DataFrame:
    """Add a digit-free `document` column built from each sentence's nouns, and its `word_count`."""
    return (
        sentences.withColumn("_words", text.document_words(col("nouns")))
        .selectExpr(
            "*",
            "array_join(_words, ' ') AS document",
            "bigint(size(_words)) AS word_count",
        )
        .drop("_words")
    )


def with_terms(sentences: DataFrame) -> DataFrame:
    """Add the `terms` extracted from each sentence's nouns. Deduplicated sentences with `terms` form a corpus."""
    return sentences.withColumn("terms", text.terms(col("nouns")))


def build_corpus(sentences: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate sentences, add `terms`, and materialize the result for reuse across passes.

    `keep` lists the columns to retain alongside `terms`. All columns are retained by default.
    """
    corpus = with_terms(deduplicate_sentences(sentences))
    return materialize(corpus if keep is None else corpus.select(*keep, "terms"))


def remove_stop_terms(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose `term` is on the 'vocabulary' stop list."""
    stop_terms = stop_words.filter("list_name = 'vocabulary'").selectExpr(
        "word AS term"
    )
    return lookup_join(df, stop_terms, "term", "anti")


def sparse_entries(vector_col: str) -> list[Column]:
    """Return the `indices` and `values` arrays of a sparse vector column."""
    return [
        unwrap_udt(vector_col)[field].alias(field) for field in ("indices", "values")
    ]


class Vocabulary:
    """A fitted vocabulary. `table` has the columns `term`, `term_id`, `doc_count`, `total_count` and `idf`.

    Its size is bounded by `VocabularyLimits.max_terms`, so it is safe to collect to the driver.
    """

    def __init__(self, table: DataFrame, sentence_count: int) -> None:
        self.table = table
        self.sentence_count = sentence_count

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        stop_words: DataFrame,
        limits: VocabularyLimits = VocabularyLimits(),
    ) -> "Vocabulary":
        """Count the corpus's terms in one pass, then remove stop words and apply `limits`."""
        # Append an empty sentinel term to every sentence to get the sentence count in the same pass. For document
        # frequency, count a term only when it differs from the previous element of the sorted array.
        term_counts, metrics = materialize_measured(
            corpus.selectExpr("sort_array(array_append(terms, '')) AS terms")
            .selectExpr("terms", "posexplode_outer(terms) AS (place, term)")
            .groupBy("term")
            .agg(
                expr("count_if(NOT term <=> get(terms, place - 1)) AS doc_count"),
                expr("count(*) AS total_count"),
            )
            .filter((col("doc_count") >= limits.min_sentences) | (col("term") == "")),
            sentences=expr("coalesce(max(doc_count), 0)"),
        )
        sentence_count = metrics["sentences"]
        table = (
            remove_stop_terms(term_counts, stop_words)
            .filter(
                (col("term") != "")
                & (col("doc_count") <= limits.max_share * sentence_count)
            )
            .orderBy(desc("total_count"), "term")
            .limit(limits.max_terms)
            .selectExpr(
                "term",
                "row_number() OVER (ORDER BY term) - 1 AS term_id",
                "doc_count",
                "total_count",
                f"ln((1 + {sentence_count}L) / (1 + doc_count)) + 1 AS idf",
            )
        )
        return cls(materialize(table), sentence_count)

    @cached_property
    def _collected(self) -> pa.Table:
        return self.table.toArrow().sort_by("term_id")

    @cached_property
    def terms(self) -> list[str]:
        """The terms, ordered by `term_id`."""
        return self._collected["term"].to_pylist()

    @property
    def doc_counts(self) -> np.ndarray:
        """The number of sentences containing each term, in the same order as `terms`."""
        return self._collected["doc_count"].to_numpy()

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # MLlib rejects an empty vocabulary. Use the empty string as a placeholder, since no sentence contains it.
        return CountVectorizerModel.from_vocabulary(
            self.terms or [""], inputCol="terms", outputCol="_counts"
        )

    def vectorize(self, corpus: DataFrame, weighting: Weighting) -> DataFrame:
        """Add a sparse `vector` column of term counts or L2-normalized TF-IDF weights, without a shuffle."""
        if weighting not in ("tfidf", "counts"):
            raise ValueError(
                f"unknown term weighting {weighting!r}; choose 'tfidf' or 'counts'"
            )
        counts_df = self._counter.transform(corpus)
        if weighting == "counts" or not self.terms:
            return counts_df.withColumnRenamed("_counts", "vector")
        # MLlib's IDF omits the final + 1, so apply the vocabulary's own IDF weights instead.
        idf = Vectors.dense(self._collected["idf"].to_numpy())
        tfidf_df = ElementwiseProduct(
            scalingVec=idf, inputCol="_counts", outputCol="_raw"
        ).transform(counts_df)
        return (
            Normalizer(inputCol="_raw", outputCol="vector")
            .transform(tfidf_df)
            .drop("_counts", "_raw")
        )

    def term_rows(self, corpus: DataFrame, weighting: Weighting) -> DataFrame:
        """Return the sentence vectors in long format: sentence key, `term` and `weight`."""
        entries = self.vectorize(corpus, weighting).select(
            *SENTENCE_KEY,
            inline(arrays_zip(*sparse_entries("vector"))).alias("term_id", "weight"),
        )
        term_weights = lookup_join(
            entries, self.table.select("term_id", "term"), "term_id"
        )
        return term_weights.select(*SENTENCE_KEY, "term", "weight")
