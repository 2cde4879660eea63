"""Represent texts as bags of short passages: word unigrams and bigrams.

Texts are lowercased and reduced to letters, digits and single spaces, so punctuation cannot obfuscate a word.
They are stored in one array of code points, where a passage is a range that starts and ends with a space.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.llm.string_kernel import KernelMachine, code_points
from tastegrid.llm.words import lengths_to_offsets, run_positions, text_slices

# A passage's evidence rises linearly from 0 at -UNCERTAINTY_MARGIN to 1 at +UNCERTAINTY_MARGIN.
UNCERTAINTY_MARGIN = 0.5

# Quantizing to this step makes sums exact, so a text's evidence does not depend on the other texts in its batch.
_EVIDENCE_STEP = 2.0**-24

_DROPPED, _SPACE = 0, ord(" ")

# Maximum word length. Longer words are split, and bigrams span each split point.
_WORD_LETTERS = 24

# Minimum number of consecutive single letters to merge into one spelled-out word.
_SPELT_OUT_LETTERS = 4

# Batch sizes (text bytes, and passages for longer texts) that keep the working arrays within the CPU cache.
_SLICE_BYTES, _PASSAGES_AT_ONCE = 2**18, 2**13


@dataclass(frozen=True)
class Passages:
    """Word unigrams and bigrams for a batch of normalized texts.

    Word `i` lies between `spaces[i]` and `spaces[i + 1]`, and text `t` starts at word `bounds[t]`.
    Passage `2 * i` is word `i`, and passage `2 * i + 1` is the bigram starting at that word.
    """

    characters: np.ndarray
    spaces: np.ndarray
    bounds: np.ndarray

    @classmethod
    def slices(cls, texts: pa.Array) -> Iterator[tuple[slice, "Passages"]]:
        """Yield the row slice and passages for each small batch of whole texts."""
        return (
            (row_slice, cls.of(texts[row_slice]))
            for row_slice in text_slices(texts, _SLICE_BYTES)
        )

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        normalized = _fold_characters(code_points(f" {' '.join(texts.to_pylist())} "))
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        text_starts -= np.searchsorted(
            np.flatnonzero(normalized == _DROPPED), text_starts
        )
        characters = normalized[normalized != _DROPPED]

        keep_mask = characters != _SPACE
        starts, stops = (np.flatnonzero(np.diff(keep_mask)) + 1).reshape(-1, 2).T
        bounds = np.searchsorted(starts, text_starts)
        is_word_end = ~_spelled_out_continuation_mask(stops - starts == 1, bounds)
        keep_mask[0] = keep_mask[stops[is_word_end]] = True
        characters = characters[keep_mask]
        bounds = lengths_to_offsets(is_word_end)[bounds]

        spaces = np.flatnonzero(characters == _SPACE)
        split_counts = (np.diff(spaces) - 2) // _WORD_LETTERS
        if split_counts.any():
            positions = np.repeat(
                spaces[:-1] + 1, split_counts
            ) + _WORD_LETTERS * run_positions(np.ones_like(split_counts), split_counts)
            characters = np.insert(characters, positions, _SPACE)
            bounds = lengths_to_offsets(split_counts + 1)[bounds]
            spaces = np.flatnonzero(characters == _SPACE)
        return cls(characters, spaces.astype(np.int32), bounds)

    def texts_of(self, passage_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, passage_ids // 2, side="right") - 1

    def spelt(self, passage_ids: np.ndarray) -> list[str]:
        decoded = self.characters.astype("<u4").tobytes().decode("utf-32-le")
        starts, ends = self._spaces_around(passage_ids)
        return [
            decoded[start + 1 : end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def margins(self, model: KernelMachine, exact_threshold: float) -> np.ndarray:
        """Return each passage's margin, or its upper bound if that is below `exact_threshold`.

        Bigrams that cross a text boundary are masked with -inf.
        """
        margins = np.zeros(2 * self.bounds[-1])
        for batch_start in range(0, len(margins), _PASSAGES_AT_ONCE):
            passage_ids = np.arange(
                batch_start, min(batch_start + _PASSAGES_AT_ONCE, len(margins))
            )
            starts, ends = self._spaces_around(passage_ids)
            characters = self.characters[starts[0] : ends[-1] + 1]
            margins[passage_ids] = model.highest_margins(
                characters, starts - starts[0], ends + 1 - starts[0]
            )
        margins[2 * self.bounds[self.bounds > 0] - 1] = -np.inf
        candidate_ids = np.flatnonzero(margins >= exact_threshold)
        margins[candidate_ids] = model.margins(self.spelt(candidate_ids))
        return margins

    def worst_stretches(self, margins: np.ndarray, window_size: int) -> np.ndarray:
        """Return each text's maximum total evidence over a sliding window of `window_size` words.

        A bigram contributes only the evidence in excess of its two unigrams combined.
        """
        evidence = (
            np.round(
                np.clip(0.5 + margins / (2 * UNCERTAINTY_MARGIN), 0, 1) / _EVIDENCE_STEP
            )
            * _EVIDENCE_STEP
        )
        evidence[1:-1:2] = np.maximum(
            evidence[1:-1:2] - evidence[:-2:2] - evidence[2::2], 0
        )
        nonzero_ids = np.flatnonzero(evidence)
        text_ids = self.texts_of(nonzero_ids)
        prefix_sums = np.append(0, np.cumsum(evidence[nonzero_ids]))
        ends = np.searchsorted(
            nonzero_ids // 2,
            np.minimum(nonzero_ids // 2 + window_size, self.bounds[text_ids + 1]),
        )
        max_evidence = np.zeros(len(self.bounds) - 1)
        np.maximum.at(max_evidence, text_ids, prefix_sums[ends] - prefix_sums[:-1])
        return max_evidence

    def _spaces_around(self, passage_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.spaces[passage_ids // 2], self.spaces.take(
            (passage_ids + 1) // 2 + 1, mode="clip"
        )


def _fold_characters(characters: np.ndarray) -> np.ndarray:
    lookup = np.bincount(characters)
    for code in np.flatnonzero(lookup).tolist():
        character = chr(code)
        lookup[code] = (
            ord(character.lower()[0])
            if character.isalnum()
            else _SPACE if character.isspace() else _DROPPED
        )
    return lookup.astype(np.min_scalar_type(lookup.max())).take(characters)


def _spelled_out_continuation_mask(
    is_single_char: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that are non-final letters of a spelled-out word."""
    has_next = np.append(is_single_char[:-1] & is_single_char[1:], False)[
        : len(is_single_char)
    ]
    has_next[bounds[bounds > 0] - 1] = False
    run_ids = np.cumsum(~has_next)
    return has_next & (
        np.bincount(run_ids, has_next)[run_ids] >= _SPELT_OUT_LETTERS - 1
    )
