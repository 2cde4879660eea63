"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text than on bad.

A compressor quickly adapts to a long input and stops using its dictionary, so texts are compressed in short
chunks and the sizes are summed. The main feature is the difference between the two sizes divided by their sum.
Calibration uses two more features to correct for confounders: the compression ratio, since repetitive text
compresses well without a dictionary, and text length, since every frame has a fixed overhead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tastegrid.llm.classifiers import (
    Calibration,
    LabelledSample,
    SampleLimits,
    TextClassifier,
    sigmoid,
)
from tastegrid.llm.words import text_sizes

QUALITY_THRESHOLD = 0.3

_CHUNK_BYTES = 512
_COMPRESSION_LEVEL = 3

# Text length is clamped to this minimum to keep the length feature within the range seen during calibration.
_MIN_TEXT_BYTES = 64


@dataclass(frozen=True)
class DictionaryPair:
    """Zstandard dictionaries trained on low-quality and high-quality text."""

    bad: bytes
    good: bytes

    @classmethod
    def train(
        cls, bad_texts: Sequence[bytes], good_texts: Sequence[bytes], size: int
    ) -> "DictionaryPair":
        return cls(
            _train_dictionary(bad_texts, size), _train_dictionary(good_texts, size)
        )

    def measures(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: the good dictionary's normalized gain, compression ratio and 1 / sqrt(length)."""
        compressors = [_build_compressor(self.bad), _build_compressor(self.good)]
        sizes = np.zeros((len(texts), 3))
        for row, text in enumerate(texts.cast(pa.large_binary())):
            chunks = _split_into_chunks(text.as_py())
            sizes[row, :2] = [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
            sizes[row, 2] = sum(map(len, chunks))
        bad_size, good_size, raw_size = sizes.T
        gain = (bad_size - good_size) / np.maximum(bad_size + good_size, 1)
        ratio = np.minimum(good_size / np.maximum(raw_size, 1), 1)
        return np.column_stack(
            [gain, ratio, np.maximum(raw_size, _MIN_TEXT_BYTES) ** -0.5]
        )


@dataclass(frozen=True)
class QualityModel(TextClassifier):
    """Classifier that scores text quality from 0 to 1 (higher is better). Empty texts get the `prior`."""

    members: tuple[tuple[DictionaryPair, Calibration], ...]
    prior: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        dictionary_bytes: int = 112_640,
    ) -> "QualityModel":
        """Fit on a sample, capped by `limits`, of the documents labeled 1 (good) or 0 (bad) in `labels`.

        Uses two-fold cross-fitting: each fold trains a dictionary pair that is calibrated on the other fold. If
        either class is missing, every text is scored with the smoothed positive rate.
        """
        sample = LabelledSample.draw(documents, labels, limits)
        fold_ids, members = sample.folds(2), []
        for train_mask in (fold_ids == 0, fold_ids == 1):
            bad_texts, good_texts = (
                sample.texts.filter(train_mask & (sample.labels == label))
                for label in (False, True)
            )
            pair = DictionaryPair.train(
                *(
                    texts.cast(pa.binary()).to_pylist()
                    for texts in (bad_texts, good_texts)
                ),
                dictionary_bytes,
            )
            features = pair.measures(sample.texts.filter(~train_mask))
            members.append(
                (
                    pair,
                    Calibration.fit(features, sample.labels[~train_mask], sample.prior),
                )
            )
        return cls(tuple(members), sample.prior)

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = [
            calibration.log_odds(pair.measures(texts))
            for pair, calibration in self.members
        ]
        return np.where(
            text_sizes(texts) > 0, sigmoid(np.mean(logits, axis=0)), self.prior
        )

    def keep_good(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows with a score of at least `threshold`."""
        return self.keep(documents, threshold, predicted=1)


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split the text into chunks of nearly equal length."""
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little training data."""
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    if sum(map(len, chunks)) < 16 * _CHUNK_BYTES:
        return b"".join(chunks)
    return zstandard.train_dictionary(
        size, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        compression_dict,
        write_dict_id=False,
        write_content_size=False,
    )
