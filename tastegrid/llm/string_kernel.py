"""A support vector machine (SVM) for short strings, with a subsequence kernel approximated using landmarks.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002): two words are similar
if they share subsequences, which are down-weighted by the number of characters they skip. The Nystroem method
(Williams and Seeger, 2001) turns kernel values against a few landmark words into features for a linear SVM.
Its decision function is a weighted sum of kernel values, so it reduces to one weight per landmark
subsequence. The cost of scoring a word is therefore independent of the number of landmarks.

Subsequences are identified by hash, so about one pair in a million collides.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tastegrid.llm.words import run_positions, slices_by_size

# A 64-bit sort key packs the word index, the subsequence hash and the gap (number of skipped characters).
_HASH_BITS, _GAP_BITS = 20, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARACTER_BATCH_SIZE = 2**13

_MAX_NEWTON_STEPS = 200


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class SparseRows(NamedTuple):
    """A sparse word-by-subsequence matrix in coordinate (COO) format."""

    word: np.ndarray
    subsequence: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of `length` characters with up to `max_gap` skips, each weighted by `decay`.

    Each word (or phrase) is padded with a space on both sides. The kernel is normalised so self-similarity is 1.
    """

    length: int = 3
    max_gap: int = 2
    decay: float = 0.8

    def features(self, words: Sequence[str]) -> SparseRows:
        batch_features = [
            self._features(words[batch], batch.start) for batch in self.slices(words)
        ]
        return SparseRows(*map(np.concatenate, zip(*batch_features, strict=True)))

    def slices(self, words: Sequence[str]) -> list[slice]:
        """Return slices that split `words` into batches whose features fit in the CPU cache."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 3
        return list(slices_by_size(sizes, _CHARACTER_BATCH_SIZE))

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` and `landmarks`."""
        landmark_rows = self.features(landmarks)
        landmark_rows = SparseRows(
            *(
                column[np.argsort(landmark_rows.subsequence, kind="stable")]
                for column in landmark_rows
            )
        )
        similarities = np.zeros((len(words), len(landmarks)))
        for batch in self.slices(words):
            word_rows = self._features(words[batch], 0)
            starts = np.searchsorted(landmark_rows.subsequence, word_rows.subsequence)
            counts = (
                np.searchsorted(
                    landmark_rows.subsequence, word_rows.subsequence, side="right"
                )
                - starts
            )
            matches = run_positions(starts, counts)
            cells = (
                np.repeat(word_rows.word, counts) * len(landmarks)
                + landmark_rows.word[matches]
            )
            np.add.at(
                similarities[batch].reshape(-1),
                cells,
                np.repeat(word_rows.weight, counts) * landmark_rows.weight[matches],
            )
        return similarities

    def subsequences(self, characters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each skip pattern, yield its gap and the subsequence hash at every start position."""
        hash_terms = [characters.astype(np.uint64) * _HASH_MULTIPLIER]
        for _ in range(self.length - 1):
            hash_terms.append(hash_terms[-1] * _HASH_MULTIPLIER)
        for offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            num_starts = max(0, len(characters) - offsets[-1])
            hashes = hash_terms[0][:num_starts].copy()
            for position, offset in enumerate(offsets, 1):
                hashes += hash_terms[position][offset : offset + num_starts]
            hashes >>= 64 - _HASH_BITS
            yield offsets[-1] + 1 - self.length, hashes.view(np.int64)

    def counts(self, texts: Iterable[np.ndarray]) -> np.ndarray:
        """Count the occurrences of each subsequence hash in the given character arrays."""
        counts = np.zeros(2**_HASH_BITS, np.int32)
        step = _CHARACTER_BATCH_SIZE
        overlap = self.length + self.max_gap
        for chunk in (
            text[start : start + step + overlap]
            for text in texts
            for start in range(0, len(text), step)
        ):
            for _, hashes in self.subsequences(chunk):
                np.add.at(counts, hashes[:step], np.int32(1))
        return counts

    def _features(self, words: Sequence[str], word_offset: int) -> SparseRows:
        padded = [f" {word} ".ljust(self.length) for word in words]
        char_to_word = np.repeat(np.arange(len(words)), list(map(len, padded)))
        keys = []
        for gap, hashes in self.subsequences(code_points("".join(padded))):
            key = (
                char_to_word[: len(hashes)] << _HASH_BITS | hashes
            ) << _GAP_BITS | gap
            keys.append(
                key[
                    char_to_word[: len(hashes)] == char_to_word[self.length + gap - 1 :]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        cells = keys >> _GAP_BITS
        run_starts = np.flatnonzero(np.diff(cells, prepend=-1))
        gap_weights = (self.decay ** np.arange(self.max_gap + 1))[
            keys & (2**_GAP_BITS - 1)
        ]
        cells = cells[run_starts]
        weight = np.add.reduceat(gap_weights, run_starts)
        word = cells >> _HASH_BITS
        weight /= np.sqrt(np.bincount(word, weight**2))[word]
        return SparseRows(word + word_offset, cells & (2**_HASH_BITS - 1), weight)


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM, stored as one weight per landmark subsequence."""

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def rejecting_all(cls, kernel: SubsequenceKernel) -> "KernelMachine":
        return cls(kernel, np.zeros(0, np.int64), np.zeros(0), -1.0)

    @classmethod
    def of(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        coefficients: np.ndarray,
        bias: float,
    ) -> "KernelMachine":
        """Build a model whose margin is `bias` plus the sum of landmark similarities weighted by `coefficients`."""
        features = kernel.features(landmarks)
        subsequences, inverse = np.unique(features.subsequence, return_inverse=True)
        return cls(
            kernel,
            subsequences,
            np.bincount(inverse, features.weight * coefficients[features.word]),
            bias,
        )

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        words: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "KernelMachine":
        """Fit a model to `words` and their boolean `labels`. `sample_weights` scales each word's squared hinge loss."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )
        design = np.column_stack(
            [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words))]
        )
        solution = _fit_squared_hinge(
            design, np.where(labels, 1.0, -1.0), sample_weights
        )
        return cls.of(kernel, landmarks, whitening @ solution[:-1], float(solution[-1]))

    @classmethod
    def mean(cls, models: Sequence["KernelMachine"]) -> "KernelMachine":
        """Return a model that averages the margins of `models`, which must all use the same kernel."""
        subsequences, inverse = np.unique(
            np.concatenate([model.subsequences for model in models]),
            return_inverse=True,
        )
        weights = np.bincount(
            inverse, np.concatenate([model.weights for model in models])
        ) / len(models)
        return cls(
            models[0].kernel,
            subsequences,
            weights,
            float(np.mean([model.bias for model in models])),
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Compute each word's decision margin. A positive margin predicts the label true."""
        margins = np.full(len(words), self.bias)
        for batch in self.kernel.slices(words):
            features = self.kernel.features(words[batch])
            margins[batch] += np.bincount(
                features.word, features.weight * self._by_hash[features.subsequence]
            )
        return margins

    def highest_margins(
        self, characters: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Compute upper bounds on the margins of spans of one text, including their spaces, using prefix sums.

        All subsequences in a span are treated as distinct, which can only underestimate the span's norm.
        """
        gap_scores = np.zeros((self.kernel.max_gap + 1, len(characters) + 1))
        pattern_counts = np.zeros(self.kernel.max_gap + 1)
        for gap, hashes in self.kernel.subsequences(characters):
            gap_scores[gap, 1 : len(hashes) + 1] += self._by_hash.take(hashes)
            pattern_counts[gap] += 1
        sums, squared_norms = np.zeros((2, len(starts)))
        for gap, prefix_sums in enumerate(
            np.cumsum(gap_scores, axis=1, out=gap_scores)
        ):
            num_positions = np.maximum(
                stops - starts - (self.kernel.length + gap - 1), 0
            )
            sums += self.kernel.decay**gap * (
                prefix_sums.take(starts + num_positions) - prefix_sums.take(starts)
            )
            squared_norms += (
                self.kernel.decay ** (2 * gap) * pattern_counts[gap] * num_positions
            )
        return self.bias + np.maximum(sums, 0) / np.sqrt(np.maximum(squared_norms, 1))

    @cached_property
    def _by_hash(self) -> np.ndarray:
        table = np.zeros(2**_HASH_BITS)
        table[self.subsequences] = self.weights
        return table

    def __reduce__(self) -> tuple:
        """Exclude the large cached lookup table when pickling."""
        return type(self), (self.kernel, self.subsequences, self.weights, self.bias)


def _fit_squared_hinge(
    design: np.ndarray, signs: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit with the finite Newton method of Keerthi and DeCoste (2005): least squares on rows that violate the margin."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(0, 1 - signs * (design @ weights)) ** 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        is_active = signs * (design @ weights) < 1
        previous_loss = loss(weights)
        scale = np.sqrt(sample_weights[is_active])
        rows = design[is_active] * scale[:, None]
        step = (
            np.linalg.solve(
                rows.T @ rows + np.eye(len(weights)),
                rows.T @ (signs[is_active] * scale),
            )
            - weights
        )
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - loss(weights) <= 1e-6 * previous_loss:
            return weights
    raise RuntimeError(
        f"the support vector machine did not converge in {_MAX_NEWTON_STEPS} steps"
    )
