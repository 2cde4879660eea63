"""Toxicity scoring with a string-kernel support vector machine (SVM).

Labels apply to sentences or whole documents, but the toxic content is usually only a word or two. The SVM therefore
scores short passages (see `passages`) and is trained from text-level labels by multiple-instance learning (see
`witnesses`). Training does not require exact spellings to recur, and the kernel generalizes to other suffixes and
inserted characters. Each text is scored by its most toxic span, so long texts do not dilute the signal.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.llm.classifiers import (
    Calibration,
    LabelledSample,
    SampleLimits,
    TextClassifier,
    sigmoid,
)
from tastegrid.llm.passages import UNCERTAINTY_MARGIN, Passages
from tastegrid.llm.string_kernel import KernelMachine, SubsequenceKernel
from tastegrid.llm.witnesses import WitnessSearch

TOXICITY_THRESHOLD = 0.5

# Cap on span length, in words. Spans otherwise match the median training text so that the calibration applies.
_MAX_SPAN_LENGTH = 200

# Early stopping: minimum passes and minimum skill gain per pass. Skill is below 1, so training always terminates.
_LEAST_PASSES, _LEAST_GAIN = 3, 0.01

# A model with a lower skill score is indistinguishable from chance.
_MIN_SKILL_SCORE = 0.05

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicityModel(TextClassifier):
    """Classifier that scores texts from 0 (clean) to 1 (toxic). A text with no words is scored as clean.

    `skill` is the fraction of label entropy explained by out-of-fold predictions.
    """

    machine: KernelMachine
    stretch_words: int
    calibration: Calibration
    skill: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        kernel: SubsequenceKernel = SubsequenceKernel(),
        landmarks: int = 400,
    ) -> "ToxicityModel":
        """Train on a sample, bounded by `limits`, of the sentences or documents labelled 1 (toxic) or 0 (clean)."""
        return cls.learn(
            LabelledSample.draw(documents, labels, limits), kernel, landmarks
        )

    @classmethod
    def learn(
        cls, sample: LabelledSample, kernel: SubsequenceKernel, landmarks: int
    ) -> "ToxicityModel":
        """Train on the untruncated sample texts and return the model from the pass with the highest skill score.

        Logs a warning if the classes are indistinguishable or one is missing. In that case, every text scores
        close to the smoothed positive-class prior.
        """
        search = WitnessSearch(sample.texts, sample.labels, kernel, landmarks)
        best_model = None
        span_length = int(
            np.clip(np.median([1, *search.word_counts]), 1, _MAX_SPAN_LENGTH)
        )
        for pass_number, (svm, evidence) in enumerate(
            search.passes(span_length), start=1
        ):
            calibration = Calibration.fit(
                _evidence_features(evidence), sample.labels, sample.prior
            )
            skill = calibration.skill(
                _evidence_features(evidence), sample.labels, sample.prior
            )
            gain = skill - best_model.skill if best_model else np.inf
            best_model = (
                cls(svm, span_length, calibration, skill) if gain > 0 else best_model
            )
            if pass_number >= _LEAST_PASSES and gain < _LEAST_GAIN:
                break
        if best_model.skill < _MIN_SKILL_SCORE:
            counts = sample.labels.sum(), len(sample.labels)
            logger.warning(
                "the toxicity model has learnt nothing from %d toxic texts among %d",
                *counts
            )
        return best_model

    def scores(self, texts: pa.Array) -> np.ndarray:
        evidence = np.zeros(len(texts))
        for batch, passages in Passages.slices(texts):
            evidence[batch] = passages.worst_stretches(
                passages.margins(self.machine, -UNCERTAINTY_MARGIN), self.stretch_words
            )
        return sigmoid(self.calibration.log_odds(_evidence_features(evidence)))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows whose toxicity score is below `threshold`."""
        return self.keep(documents, threshold, predicted=0)


def _evidence_features(evidence: np.ndarray) -> np.ndarray:
    return np.log1p(evidence)[:, None]
