"""Term analysis: top TF-IDF terms, frequent itemsets and embedding similarity."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    log,
    size,
    sort_array,
)

from tastegrid.functions import text
from tastegrid.functions.stars import valid_score_or_null
from tastegrid.functions.ties import round_for_comparison
from tastegrid.operators.topics.model import SEED
from tastegrid.operators.topics.sentence_matrix import SentenceMatrix, SparseRows
from tastegrid.operators.topics.vocabulary import (
    Vocabulary,
    deduplicate_sentences,
    remove_stop_terms,
)
from tastegrid.scale.joins import lookup_join
from tastegrid.scale.ranking import top_k
from tastegrid.scale.scratch import materialize

_RELATED_SCHEMA = "noun string, rank int, related_noun string, similarity double"

# Width of the co-occurrence sketch, as a multiple of the embedding size.
_OVERSAMPLING = 4


def top_tfidf_terms(
    sentences: DataFrame, stop_words: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` terms per business by TF-IDF, treating each business as one document."""
    # explode_outer emits a null term for a business with no terms, so it is still included in the business count.
    term_stats = materialize(
        deduplicate_sentences(sentences.filter("business_id IS NOT NULL"))
        .withColumn("term", explode_outer(array_distinct(text.terms(col("nouns")))))
        .groupBy("business_id", "term")
        .agg(
            count("*").alias("sentence_count"),
            avg(valid_score_or_null(col("score"))).alias("mean_score"),
        )
    )
    business_count = term_stats.select(count_distinct("business_id")).scalar()
    doc_counts = remove_stop_terms(term_stats.groupBy("term").count(), stop_words)
    idf = doc_counts.select(
        "term", (log((1 + business_count) / (1 + col("count"))) + 1).alias("rarity")
    )
    tfidf = lookup_join(term_stats, idf, "term").withColumn(
        "weight", expr("sentence_count * rarity")
    )
    ranked_terms = top_k(
        tfidf, ["business_id"], [round_for_comparison("weight").desc(), "term"], k
    )
    return ranked_terms.select(
        "business_id", "rank", "term", "sentence_count", "weight", "mean_score"
    )


def _filter_vocabulary_terms(corpus: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Filter each sentence's `terms` to the vocabulary, preserving order and duplicates."""
    return corpus.select(
        text.filter_known_terms("terms", vocabulary.terms).alias("terms")
    )


def frequent_term_sets(
    corpus: DataFrame, vocabulary: Vocabulary, min_support: float = 0.002
) -> DataFrame:
    """Use FP-growth to find term sets that occur in at least a `min_support` fraction of all sentences."""
    sentence_count = max(1, vocabulary.sentence_count)
    # Set minSupport half a sentence below the exact count, so floating-point error cannot shift the threshold.
    min_count = math.ceil(Fraction(str(min_support)) * sentence_count)
    fp_growth = FPGrowth(
        itemsCol="terms", minSupport=(min_count - 0.5) / sentence_count
    )
    transactions = _filter_vocabulary_terms(corpus, vocabulary).withColumn(
        "terms", array_distinct("terms")
    )
    return fp_growth.fit(materialize(transactions)).freqItemsets.select(
        array_join(sort_array("items"), " ").alias("terms"),
        size("items").alias("set_size"),
        col("freq").alias("sentence_count"),
        (col("freq") / sentence_count).alias("support"),
    )


def term_vectors(
    corpus: DataFrame, vocabulary: Vocabulary, vector_size: int = 16, seed: int = SEED
) -> np.ndarray:
    """Compute term embeddings from co-occurrence. A term that never co-occurs with another gets a zero vector.

    The embeddings are the leading components of observed minus expected sentence-level co-occurrence. One
    pass multiplies the co-occurrence matrix by random signs without materializing term pairs, and the resulting
    low-dimensional sketch is factorised (Halko, Martinsson and Tropp, 2011). All distributed sums are
    integer-valued, so the result does not depend on the partitioning.
    """
    doc_counts = vocabulary.doc_counts
    signs = np.random.default_rng(seed).choice(
        [-1, 1], (_OVERSAMPLING * vector_size, len(doc_counts))
    )
    probes = np.vstack(
        [
            np.ones(len(doc_counts)),
            signs * np.rint(8 * np.sqrt(doc_counts.max(initial=1) / doc_counts)),
        ]
    )
    sketch = SentenceMatrix(corpus, vocabulary, "counts").add_up(
        _cooccurrence_product, probes, line_count=len(doc_counts)
    )
    observed = sketch - (probes * doc_counts).T
    marginals = observed[:, 0]
    expected = np.outer(marginals, probes @ marginals) / max(1, marginals.sum())
    residuals = (observed - expected) / np.sqrt(np.maximum(marginals, 1))[:, None]
    return (
        residuals
        @ np.linalg.eigh(residuals.T @ residuals).eigenvectors[:, -vector_size:]
    )


def _cooccurrence_product(
    sentences: SparseRows, copies: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Multiply the batch's term co-occurrence matrix, including its diagonal, by the probe vectors."""
    sentence_sums = sentences.sum_by_row(probes[:, sentences.columns]).T * copies
    return sentences.sum_by_column(sentence_sums[:, sentences.rows])


def related_terms(
    corpus: DataFrame, vocabulary: Vocabulary, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each vocabulary term's `k` nearest neighbours by cosine similarity of their `term_vectors`."""
    spark = corpus.sparkSession
    vectors = term_vectors(corpus, vocabulary, seed=seed)
    norms = np.linalg.norm(vectors, axis=1)
    nonzero_rows = np.flatnonzero(norms)
    # The vocabulary bounds the size of the embeddings, so broadcast them and let each task rank its own partition.
    broadcast_embeddings = spark.sparkContext.broadcast(
        (
            np.array(vocabulary.terms, object)[nonzero_rows],
            vectors[nonzero_rows] / norms[nonzero_rows, None],
        )
    )

    def find_nearest_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms, unit_vectors = broadcast_embeddings.value
        for batch in batches:
            for i in batch["id"].to_pylist():
                similarities = (unit_vectors @ unit_vectors[i]).round(12)
                candidates = np.argpartition(-similarities, min(k, len(terms) - 1))[
                    : k + 1
                ]
                candidates = candidates[
                    np.lexsort((candidates, -similarities[candidates]))
                ]
                neighbours = candidates[candidates != i][:k]
                ranks = np.arange(1, len(neighbours) + 1, dtype=np.int32)
                columns = [
                    [terms[i]] * len(neighbours),
                    ranks,
                    terms[neighbours],
                    similarities[neighbours],
                ]
                yield pa.record_batch(
                    columns, ["noun", "rank", "related_noun", "similarity"]
                )

    return spark.range(len(nonzero_rows)).mapInArrow(
        find_nearest_terms, _RELATED_SCHEMA
    )
