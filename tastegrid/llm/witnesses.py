"""Multiple-instance learning: train a passage-level kernel SVM from text-level labels.

A toxic text contains at least one positive passage (a witness), and a clean text contains none (Andrews,
Tsochantaridis and Hofmann, "Support Vector Machines for Multiple-Instance Learning", 2002). Training alternates
between fitting the model and mining all texts for witnesses and hard negatives (clean passages that violate the
margin). Texts are always scored out of fold, since an incorrect witness would otherwise reinforce itself
(Cinbis, Verbeek and Schmid, "Multi-fold MIL Training for Weakly Supervised Object Localization", 2014).
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.llm.passages import UNCERTAINTY_MARGIN, Passages
from tastegrid.llm.prefix_filter import shingle_sets
from tastegrid.llm.string_kernel import KernelMachine, SubsequenceKernel
from tastegrid.llm.words import run_positions, text_slices

_NUM_FOLDS = 3

# Besides a text's top passage, select the top passage of each block of words if few clean candidates score as high.
_BLOCK_WORDS, _CLEAN_SHARE = 25, 0.01

# Misclassification cost of a passage, multiplied by the number of texts it was selected from.
_SVM_COST = 1.5

# The initial model weights a subsequence by how far its toxic-to-clean log frequency ratio exceeds this floor
# plus this many standard errors.
_EXCESS_FLOOR, _STANDARD_ERRORS = 0.3, 1.5


class _Bag(NamedTuple):
    """A batch of texts with the same fold and label. `rows` holds their indices in the sample."""

    fold: int
    is_toxic: bool
    rows: np.ndarray
    passages: Passages


class WitnessSearch:
    """Mines training examples from all passages of `texts`, stored as sets of (row, passage) per fold and label."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        kernel: SubsequenceKernel,
        landmarks: int,
    ) -> None:
        self._kernel, self._landmarks = kernel, landmarks
        self._examples = {
            (fold, label): set()
            for fold in range(_NUM_FOLDS)
            for label in (False, True)
        }
        self._bags = []
        self.word_counts = np.zeros(len(texts), int)
        folds = _assign_folds(texts)
        for fold, label in self._examples:
            rows = np.flatnonzero((folds == fold) & (labels == label))
            for batch, passages in Passages.slices(texts.take(rows)):
                self._bags.append(_Bag(fold, label, rows[batch], passages))
                self.word_counts[rows[batch]] = np.diff(passages.bounds)

    def passes(self, span_length: int) -> Iterator[tuple[KernelMachine, np.ndarray]]:
        """Yield the average of the fold models and each text's out-of-fold evidence after every training pass."""
        # Longer subsequences distinguish toxic words that share their syllables with harmless ones.
        for kernel in (
            self._kernel,
            SubsequenceKernel(self._kernel.length + 2, max_gap=1),
        ):
            self._read(self._contrasts(kernel), span_length, exact_from=np.inf)
        while True:
            models = [self._fit_without(fold) for fold in range(_NUM_FOLDS)]
            for fold in range(_NUM_FOLDS):
                self._examples[fold, True].clear()
            yield KernelMachine.mean(models), self._read(
                models, span_length, exact_from=-UNCERTAINTY_MARGIN
            )

    def _read(
        self, models: Sequence[KernelMachine], span_length: int, exact_from: float
    ) -> np.ndarray:
        """Score each held-out fold with its model, store the mined examples, and return each text's evidence."""
        evidence = np.zeros(len(self.word_counts))
        candidates = []
        for bag in self._bags:
            margins = bag.passages.margins(models[bag.fold], exact_from)
            evidence[bag.rows] = bag.passages.worst_stretches(margins, span_length)
            candidates.append((bag, *_select_candidate_passages(bag.passages, margins)))
        clean_margins = [
            margins for bag, _, margins, _ in candidates if not bag.is_toxic
        ]
        threshold = np.quantile(
            np.concatenate([[-1], *clean_margins]), 1 - _CLEAN_SHARE
        )
        for bag, passage_idx, margins, is_best in candidates:
            passage_idx = passage_idx[
                (is_best | (margins > threshold))
                & ((is_best & bag.is_toxic) | (margins > -1))
            ]
            rows = bag.rows[bag.passages.texts_of(passage_idx)].tolist()
            self._examples[bag.fold, bag.is_toxic].update(
                zip(rows, bag.passages.spelt(passage_idx), strict=True)
            )
        return evidence

    def _contrasts(self, kernel: SubsequenceKernel) -> list[KernelMachine]:
        """Build an initial model per fold from the subsequences overrepresented in the other folds' toxic texts."""
        counts = {
            key: kernel.counts(
                bag.passages.characters
                for bag in self._bags
                if (bag.fold, bag.is_toxic) == key
            )
            for key in self._examples
        }
        models = []
        for fold in range(_NUM_FOLDS):
            clean, toxic = (
                sum(counts[other, label] for other in _other_folds(fold))
                for label in (False, True)
            )
            feature_idx = np.flatnonzero(toxic)
            expected_ratio = (toxic.sum() + 1) / (clean.sum() + 1)
            clean = clean[feature_idx] + 1
            toxic = toxic[feature_idx]
            shrinkage = _EXCESS_FLOOR + _STANDARD_ERRORS * np.sqrt(
                1 / toxic + 1 / clean
            )
            weights = np.log(toxic / clean / expected_ratio) - shrinkage
            models.append(
                KernelMachine(
                    kernel, feature_idx[weights > 0], weights[weights > 0], bias=0.0
                )
            )
        return models

    def _fit_without(self, fold: int) -> KernelMachine:
        """Fit a model with `fold` held out, using the most frequent examples of each label as landmarks.

        Recurring witnesses are augmented by random character insertion.
        """
        clean, toxic = (
            _count_passages(
                self._examples[other, label] for other in _other_folds(fold)
            )
            for label in (False, True)
        )
        if not toxic or not clean:
            return KernelMachine.rejecting_all(self._kernel)
        chars = "".join(clean)
        rng = np.random.default_rng(fold)
        augmented = [
            passage[:position] + chars[rng.integers(len(chars))] + passage[position:]
            for passage, count in (toxic - clean).items()
            for position in rng.permutation(len(passage) + 1)[: count - 1]
        ]
        most_frequent = [
            *toxic.most_common(self._landmarks // 2),
            *clean.most_common(self._landmarks),
        ]
        landmarks = [passage for passage, _ in most_frequent[: self._landmarks]]
        passages = [*clean, *toxic, *augmented]
        costs = _SVM_COST * np.array(
            [*clean.values(), *toxic.values(), *[1] * len(augmented)]
        )
        return KernelMachine.fit(
            self._kernel,
            landmarks,
            passages,
            np.arange(len(costs)) >= len(clean),
            costs,
        )


def _other_folds(fold: int) -> list[int]:
    return [other for other in range(_NUM_FOLDS) if other != fold]


def _assign_folds(texts: pa.Array) -> np.ndarray:
    """Assign folds by minimum shingle hash, so near-duplicates usually share a fold and do not leak labels."""
    hash_sets = chain.from_iterable(
        shingle_sets(texts[batch], 5) for batch in text_slices(texts, 2**20)
    )
    return np.array(
        [zlib.crc32(shingles[:1]) % _NUM_FOLDS for shingles in hash_sets], int
    )


def _count_passages(examples: Iterable[set[tuple[int, str]]]) -> Counter:
    """Count the texts each passage was selected from, in deterministic hash order to avoid alphabetical bias."""
    passages = (passage for _, passage in chain.from_iterable(examples))
    return Counter(
        sorted(passages, key=lambda passage: (zlib.crc32(passage.encode()), passage))
    )


def _select_candidate_passages(
    passages: Passages, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index and margin of each word block's top passage, and whether it also ranks first in its text."""
    block_counts = -(-np.diff(passages.bounds) // _BLOCK_WORDS)
    block_idx = run_positions(np.zeros_like(block_counts), block_counts)
    top_idx = _segment_argmax(
        margins,
        2 * (np.repeat(passages.bounds[:-1], block_counts) + _BLOCK_WORDS * block_idx),
    )
    return (
        top_idx,
        margins[top_idx],
        np.isin(
            top_idx,
            top_idx[_segment_argmax(margins[top_idx], np.flatnonzero(block_idx == 0))],
        ),
    )


def _segment_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index in `values` of the first maximum of each segment, given the segment `starts`."""
    segment_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_idx = np.flatnonzero(values == segment_max)
    return max_idx[np.searchsorted(max_idx, starts)]
