"""Non-negative matrix factorisation of the sentence-term matrix, X = WH, with an elastic-net penalty.

MLlib has no NMF, and its non-negative ALS ignores missing entries. Here each pass over the
`SentenceMatrix` solves the rows of W exactly and aggregates the sufficient statistics for updating H.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tastegrid.operators.topics.model import (
    NEGLIGIBLE_WEIGHT,
    SEED,
    TOPIC_COUNT,
    TopicModel,
    check_topic_count,
    topic_matrix,
)
from tastegrid.operators.topics.nnls import solve_nonnegative
from tastegrid.operators.topics.sentence_matrix import SentenceMatrix, SparseRows
from tastegrid.operators.topics.vocabulary import Vocabulary
from tastegrid.scale.convergence import iterate_with_limit

# Round fitted weights to this many decimals to remove floating-point noise from the summation order.
_WEIGHT_DECIMALS = 9

# Keeps the system non-singular when there is no L2 penalty. Relative to the largest Gram matrix entry.
_MIN_RIDGE = 1e-12

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Penalty:
    """Elastic-net penalty `l1 * sum(x) + l2 / 2 * sum(x ** 2)` on W and H. `l1_ratio` splits `alpha` into L1 and L2."""

    alpha: float = 0.1
    l1_ratio: float = 0.5

    def __post_init__(self) -> None:
        if self.alpha < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(
                f"alpha must not be negative, and l1_ratio must be from 0 to 1; got {self}"
            )

    @property
    def l1(self) -> float:
        return self.alpha * self.l1_ratio

    @property
    def l2(self) -> float:
        return self.alpha * (1 - self.l1_ratio)

    def best_factor(self, other_gram: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Solve for one factor's rows, given the other factor's Gram matrix and its products with X."""
        ridge = max(self.l2, _MIN_RIDGE * other_gram.diagonal().max(initial=1))
        return solve_nonnegative(
            other_gram + ridge * np.eye(len(other_gram)), products - self.l1
        )

    def sentence_weights(self, sentences: SparseRows, topics: np.ndarray) -> np.ndarray:
        products = sentences.sum_by_row(sentences.values * topics[:, sentences.columns])
        return self.best_factor(topics @ topics.T, products)


@dataclass(frozen=True)
class NmfModel(TopicModel):
    """NMF model that computes a sentence's topic weights by regularized non-negative least squares."""

    penalty: Penalty = Penalty()

    def with_weights(self, corpus: DataFrame) -> DataFrame:
        return self._weighed_by(self.penalty.sentence_weights, corpus)

    def objective(self, matrix: SentenceMatrix) -> float:
        """Evaluate the training objective for these topics with optimal sentence weights."""
        return _Sums.over(matrix, self.matrix, self.penalty).objective(
            matrix, self.matrix, self.penalty
        )


def model_from_topic_terms(
    topic_terms: DataFrame, vocabulary: Vocabulary, penalty: Penalty = Penalty()
) -> NmfModel:
    """Build a model from a (`topic`, `term`, `weight`) table, ignoring out-of-vocabulary terms."""
    return NmfModel(
        vocabulary, "tfidf", *topic_matrix(topic_terms, vocabulary), penalty
    )


def fit_nmf(
    matrix: SentenceMatrix,
    topic_count: int = TOPIC_COUNT,
    seed: int = SEED,
    tolerance: float = 1e-4,
    max_passes: int = 1000,
    penalty: Penalty = Penalty(),
) -> NmfModel:
    """Fit NMF by alternating W and H updates until the objective's relative improvement is within `tolerance`."""
    check_topic_count(topic_count)
    topics = _initialize_topics(matrix.vocabulary.doc_counts, topic_count, seed)
    objective = np.inf
    for pass_number in iterate_with_limit("NMF", max_passes) if topics.size else ():
        stats = _Sums.over(matrix, topics, penalty)
        prev_objective = objective
        objective = stats.objective(matrix, topics, penalty)
        logger.info("NMF pass %d: objective %.6g", pass_number, objective)
        topics = _rescale_topics(
            penalty.best_factor(stats.gram, stats.products).T, stats, penalty
        )
        if prev_objective - objective <= tolerance * max(
            objective, tolerance * matrix.squared_norm
        ):
            break
    topic_ids = list(range(topic_count))
    return NmfModel(
        matrix.vocabulary,
        matrix.weighting,
        topic_ids,
        topics.round(_WEIGHT_DECIMALS),
        penalty,
    )


def explained_share(matrix: SentenceMatrix, topics: np.ndarray) -> float:
    """Return the fraction of X's squared norm explained by non-negative combinations of `topics`."""
    if not matrix.squared_norm:
        return 0.0
    # Rescale topics to a large fixed norm, so the penalty is negligible and models of any scale are comparable.
    topics = (
        1000
        * topics
        / np.maximum(np.linalg.norm(topics, axis=1, keepdims=True), NEGLIGIBLE_WEIGHT)
    )
    return (
        1
        - _Sums.over(matrix, topics, Penalty()).squared_error(matrix, topics)
        / matrix.squared_norm
    )


@dataclass(frozen=True)
class _Sums:
    """Sufficient statistics of the optimal W for fixed topics, from one pass: X'W, W'W and the column sums of W."""

    products: np.ndarray
    gram: np.ndarray
    totals: np.ndarray

    @classmethod
    def over(
        cls, matrix: SentenceMatrix, topics: np.ndarray, penalty: Penalty
    ) -> "_Sums":
        n_topics, n_terms = topics.shape
        stacked = matrix.add_up(
            partial(_sufficient_statistics, penalty),
            topics,
            line_count=n_terms + n_topics + 1,
        )
        return cls(stacked[:n_terms], stacked[n_terms:-1], stacked[-1])

    def squared_error(self, matrix: SentenceMatrix, topics: np.ndarray) -> float:
        explained = 2 * np.sum(self.products.T * topics) - np.sum(
            self.gram * (topics @ topics.T)
        )
        return float(matrix.squared_norm - explained)

    def objective(
        self, matrix: SentenceMatrix, topics: np.ndarray, penalty: Penalty
    ) -> float:
        l1_norm = self.totals.sum() + topics.sum()
        squared_l2_norm = np.trace(self.gram) + np.sum(topics**2)
        return float(
            self.squared_error(matrix, topics) / 2
            + penalty.l1 * l1_norm
            + penalty.l2 / 2 * squared_l2_norm
        )


def _sufficient_statistics(
    penalty: Penalty, sentences: SparseRows, copies: np.ndarray, topics: np.ndarray
) -> np.ndarray:
    weights = penalty.sentence_weights(sentences, topics)
    scaled_weights = weights.T * copies
    products = sentences.sum_by_column(
        sentences.values * scaled_weights[:, sentences.rows]
    )
    return np.vstack([products, scaled_weights @ weights, scaled_weights.sum(axis=1)])


def _initialize_topics(
    doc_counts: np.ndarray, topic_count: int, seed: int
) -> np.ndarray:
    """Initialize each topic with small random weights and one anchor term, chosen by highest document frequency."""
    topics = np.random.default_rng(seed).uniform(0, 0.1, (topic_count, len(doc_counts)))
    anchors = np.argsort(-doc_counts, kind="stable")[:topic_count]
    topics[np.arange(len(anchors)), anchors] = doc_counts[anchors] ** 0.25
    return topics


def _rescale_topics(topics: np.ndarray, stats: _Sums, penalty: Penalty) -> np.ndarray:
    """Rescale each topic to minimise the penalty; W absorbs the inverse scale in the next pass.

    The product WH is unchanged. Alternating updates alone would need hundreds of passes to reach this scale.
    """
    if not penalty.alpha:
        return topics
    scales = np.geomspace(1 / 16, 16, 2001)[:, None]
    l1_norms = scales * topics.sum(axis=1) + stats.totals / scales
    squared_l2_norms = (
        scales**2 * np.sum(topics**2, axis=1) + stats.gram.diagonal() / scales**2
    )
    return (
        topics
        * scales[
            np.argmin(penalty.l1 * l1_norms + penalty.l2 / 2 * squared_l2_norms, axis=0)
        ]
    )
