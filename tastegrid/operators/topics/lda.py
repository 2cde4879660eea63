"""Latent Dirichlet allocation by variational EM (Blei, Ng and Jordan, 2003), an alternative to NMF.

MLlib's LDA only supports random initialization, which often merges clearly distinct topics, and
its result depends on the partitioning. This implementation initializes from a coarse NMF fit instead,
and uses the same distributed passes over the `SentenceMatrix` as NMF.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame

from tastegrid.operators.topics.model import SEED, TOPIC_COUNT, TopicModel
from tastegrid.operators.topics.nmf import fit_nmf
from tastegrid.operators.topics.sentence_matrix import SentenceMatrix, SparseRows
from tastegrid.scale.convergence import iterate_with_limit

# Sparse Dirichlet priors: a sentence covers one or two topics, and a topic uses a small part of the vocabulary.
_SENTENCE_PRIOR = 0.1
_TOPIC_PRIOR = 0.05

# Inference has converged for a sentence once a step reassigns less than this fraction of its terms.
_INFERENCE_TOLERANCE = 1e-4
_MAX_INFERENCE_STEPS = 100_000

# Relative convergence tolerance for the NMF fit that initializes the topics.
_COARSE_TOLERANCE = 0.01

# Round probabilities to this many decimals to remove floating-point noise from the summation order.
_PROBABILITY_DECIMALS = 13

logger = logging.getLogger(__name__)


class LdaModel(TopicModel):
    """LDA model with a term distribution per topic. A sentence's weights sum to 1, or are 0 if it has no terms."""

    def with_weights(self, corpus: DataFrame) -> DataFrame:
        return self._weighed_by(_infer_topic_distributions, corpus)


def fit_lda(
    matrix: SentenceMatrix,
    topic_count: int = TOPIC_COUNT,
    seed: int = SEED,
    tolerance: float = 0.01,
    max_passes: int = 1000,
) -> LdaModel:
    """Fit LDA, iterating until the topics' mean total variation distance between passes is within `tolerance`."""
    nmf_model = fit_nmf(matrix, topic_count, seed, _COARSE_TOLERANCE)
    topics = nmf_model.matrix
    if topics.size:
        topics = _normalize_rows(topics + _TOPIC_PRIOR * (topics.mean() or 1))
        for pass_number in iterate_with_limit("LDA", max_passes):
            expected_counts = matrix.add_up(
                _expected_term_counts, topics, line_count=topics.shape[1]
            )
            prev_topics = topics
            topics = _normalize_rows(expected_counts.T + _TOPIC_PRIOR)
            mean_change = np.abs(topics - prev_topics).sum() / (2 * topic_count)
            logger.info(
                "LDA pass %d: moved %.3g of the probability", pass_number, mean_change
            )
            if mean_change <= tolerance:
                break
    return LdaModel(
        matrix.vocabulary,
        matrix.weighting,
        nmf_model.topics,
        topics.round(_PROBABILITY_DECIMALS),
    )


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _expected_term_counts(
    sentences: SparseRows, copies: np.ndarray, topics: np.ndarray
) -> np.ndarray:
    """Return the expected count of each term in each topic."""
    return sentences.sum_by_column(
        _infer_topic_assignments(sentences, topics) * copies[sentences.rows]
    )


def _infer_topic_distributions(sentences: SparseRows, topics: np.ndarray) -> np.ndarray:
    counts = sentences.sum_by_row(_infer_topic_assignments(sentences, topics))
    return _normalize_rows(counts + _SENTENCE_PRIOR) * counts.any(axis=1, keepdims=True)


def _infer_topic_assignments(sentences: SparseRows, topics: np.ndarray) -> np.ndarray:
    """Run the E-step: split each entry's value across topics in proportion to their posterior probabilities.

    Convergence is checked per sentence, so a sentence's result does not depend on the rest of the batch.
    """

    def normalize_to_values(scores: np.ndarray) -> np.ndarray:
        return scores * (sentences.values / scores.sum(axis=0))

    assignments = normalize_to_values(topics.take(sentences.columns, axis=1))
    entries = np.arange(len(sentences.rows))
    counts = sentences.sum_by_row(assignments)
    for _ in iterate_with_limit("a sentence's topic mix", _MAX_INFERENCE_STEPS):
        topic_weights = _exp_digamma(counts.T + _SENTENCE_PRIOR).take(
            sentences.rows, axis=1
        )
        assignments[:, entries] = updated = normalize_to_values(
            topics.take(sentences.columns, axis=1) * topic_weights
        )
        prev_counts = counts
        counts = sentences.sum_by_row(updated)
        is_active = np.abs(counts - prev_counts).sum(
            axis=1
        ) / 2 > _INFERENCE_TOLERANCE * counts.sum(axis=1)
        if not is_active.any():
            break
        entries, counts, sentences = (
            entries[is_active[sentences.rows]],
            counts[is_active],
            sentences.only(is_active),
        )
    return assignments


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to about four digits, using three recurrence steps and the asymptotic series."""
    shifted = x + 2.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))
