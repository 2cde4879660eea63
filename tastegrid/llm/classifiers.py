"""Shared text classifier components: bounded training samples, calibration and DataFrame scoring."""

import zlib
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and bytes of text in the training sample, for each of the two labels."""

    rows: int = 4_000
    text_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class LabelledSample:
    """Deduplicated, untruncated texts with their labels, and the prior of label 1 across all labelled rows."""

    texts: pa.Array
    labels: np.ndarray
    prior: float

    @classmethod
    def draw(
        cls, documents: DataFrame, labels: DataFrame, limits: SampleLimits
    ) -> "LabelledSample":
        """Sample `labels` (`doc_id`, `label`) by hash and join the `text` from `documents`.

        Labels other than 0 and 1, and null or empty texts, are excluded. The sample is independent of
        row order and partitioning.
        """
        valid_labels = labels.select("doc_id", col("label").cast("int")).where(
            "doc_id IS NOT NULL AND label IN (0, 1)"
        )
        num_labelled, num_positive = valid_labels.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        hashed_labels = valid_labels.withColumn("lot", xxhash64("doc_id")).orderBy(
            "lot", "doc_id"
        )
        negatives, positives = (
            hashed_labels.where(col("label") == label).limit(limits.rows)
            for label in (0, 1)
        )
        texts = (
            documents.select("doc_id", "text")
            .join(broadcast(negatives.union(positives)), "doc_id")
            .where(octet_length("text").between(1, limits.text_bytes))
            .groupBy("label", make_valid_utf8("text").alias("text"))
            .agg(F.min("lot").alias("lot"))
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            sample = texts.join(
                broadcast(_limit_sample_bytes(texts, limits.text_bytes)),
                ["label", "lot"],
            ).toArrow()
        finally:
            texts.unpersist()
        sample = sample.sort_by(
            [(name, "ascending") for name in ("label", "lot", "text")]
        )
        return cls(
            sample["text"].combine_chunks(),
            sample["label"].to_numpy() == 1,
            (num_positive + 1) / (num_labelled + 2),
        )

    def folds(self, num_folds: int) -> np.ndarray:
        """Return a fold index for each text, stratified by label."""
        checksums = [zlib.crc32(text.as_buffer()) for text in self.texts]
        return np.argsort(np.lexsort((checksums, self.labels))) % num_folds


def _limit_sample_bytes(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Return each label's lowest hashes (`lot`) whose texts fit in `max_bytes`. Collects only one size per hash."""
    sizes = texts.groupBy("label", "lot").agg(F.sum(octet_length("text")).alias("size"))
    sizes = sizes.where(col("size") <= max_bytes).toArrow().sort_by("lot")
    cumulative_bytes = sizes.to_pandas().groupby("label")["size"].cumsum().to_numpy()
    return texts.sparkSession.createDataFrame(
        sizes.filter(cumulative_bytes <= max_bytes).select(["label", "lot"])
    )


class TextClassifier(ABC):
    """A fitted model that is small enough to be serialized in task closures."""

    @abstractmethod
    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""

    def classify(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Add or replace the columns `score` and `predicted`, which is 1 if the score is at least `threshold`.

        Only `text` is read, so identical texts get identical scores, and null is scored as an empty string. All
        rows are kept, including duplicates. Empty input gives empty output, and no shuffle is needed.
        """

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts))

        # Prevent filter pushdown from duplicating the UDF, which would score every text twice.
        score_udf = score.asNondeterministic()
        scored_df = documents.withColumn(
            "score", score_udf(make_valid_utf8(coalesce("text", lit(""))))
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep(self, documents: DataFrame, threshold: float, predicted: int) -> DataFrame:
        """Return the rows classified as `predicted`, with their columns unchanged."""
        classified_df = self.classify(
            documents.select(struct("*").alias("row"), "text"), threshold
        )
        return classified_df.where(col("predicted") == predicted).select("row.*")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


@dataclass(frozen=True)
class Calibration:
    """Logistic regression from a few text features to the log-odds of label 1."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, prior: float
    ) -> "Calibration":
        """Fit Platt scaling with the rows weighted to match `prior`. With only one class, always predict the prior.

        Label smoothing keeps the weights finite when the features separate the classes perfectly.
        """
        num_positive = labels.sum()
        num_negative = (~labels).sum()
        if not num_positive or not num_negative:
            return cls(np.zeros(features.shape[1]), float(np.log(prior / (1 - prior))))
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        sample_weights = np.where(
            labels, prior / num_positive, (1 - prior) / num_negative
        )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-6)
        coefficients = _fit_logistic_regression(
            np.column_stack([(features - mean) / std, np.ones(len(labels))]),
            targets,
            sample_weights,
        )
        weights = coefficients[:-1] / std
        return cls(weights, float(coefficients[-1] - mean @ weights))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept

    def skill(self, features: np.ndarray, labels: np.ndarray, prior: float) -> float:
        """Return the fraction of label entropy that the model explains, with the classes weighted to match `prior`."""
        if labels.all() or not labels.any():
            return 0.0
        losses = np.logaddexp(0, np.where(labels, -1, 1) * self.log_odds(features))
        entropy = -prior * np.log(prior) - (1 - prior) * np.log(1 - prior)
        return float(
            1
            - (prior * losses[labels].mean() + (1 - prior) * losses[~labels].mean())
            / entropy
        )


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 1e-5,
) -> np.ndarray:
    """Fit the weights by Newton's method with step halving. The loss is convex, so the loop always terminates."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + l2_penalty * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (probs - targets)) + l2_penalty * weights,
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-12:
            return weights
        weights = weights - step
