"""A bidirectional FM-index over one vocabulary shard, with vectorized search for all of the shard's words.

The words are concatenated with delimiters. A pattern is represented by a suffix array interval of that text and an
interval of the same size for the reversed text. The pattern can be extended by one character at either end while both
intervals stay synchronized (Lam et al., "High Throughput Short Read Alignment via Bi-directional BWT", 2009).

A single edit leaves half of a word unchanged. A search therefore matches one half exactly, from the middle to its
delimiter, and then matches the other half with at most one edit (Kucherov, Salikhov and Tsur, "Approximate String
Matching using a Bidirectional Index", 2016).

All searches advance in lockstep, one character at a time, so a very long word would stall the whole batch. Its
non-branching substrings are therefore matched in a single step, by binary search over the same suffix arrays.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from tastegrid.llm.words import lengths_to_offsets, run_positions

_DELIMITER = 0
_LEFTWARD, _RIGHTWARD = -1, 1

# Big-endian, so comparing the raw bytes of two character arrays gives lexicographic order.
_SORT_KEY_DTYPE = ">u4"


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the text's rotation offsets, sorted by at least their first `depth` characters using prefix doubling."""
    ranks, prefix_length = text, 1
    while True:
        keys = ranks
        width = prefix_length
        base = int(ranks.max()) + 1
        while prefix_length < depth and int(keys.max()) < 2**62 // base:
            keys = keys * base + np.roll(ranks, -prefix_length)
            prefix_length = prefix_length + width
        if prefix_length >= depth:
            return np.argsort(keys)
        ranks = np.unique(keys, return_inverse=True)[1]


class _BurrowsWheelerTransform:
    """A Burrows-Wheeler transform stored as a wavelet matrix, whose size is logarithmic in the alphabet size."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._text = text
        self.order = _build_suffix_array(text, depth)
        chars, self._levels = text[self.order - 1], []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_zero = chars >> bit & 1 == 0
            self._levels.append((bit, lengths_to_offsets(is_zero)))
            chars = np.concatenate([chars[is_zero], chars[~is_zero]])
        # Equal characters are now contiguous. The shift maps each run to that character's suffix array bucket.
        self._shift = (
            lengths_to_offsets(np.bincount(text))[:-1]
            - np.unique(chars, return_index=True)[1]
        )

    def follow(
        self, start: np.ndarray, size: np.ndarray, char: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prepend `char` to each pattern. Return the new start, size and count of smaller preceding characters."""
        stop, num_smaller = start + size, 0
        for bit, zeros in self._levels:
            is_one = char >> bit & 1 == 1
            low = zeros[start]
            high = zeros[stop]
            num_smaller = num_smaller + is_one * (high - low)
            start = np.where(is_one, zeros[-1] + start - low, low)
            stop = np.where(is_one, zeros[-1] + stop - high, high)
        return start + self._shift[char], stop - start, num_smaller

    def letters(
        self, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (interval index, character) for each distinct character that precedes an interval's pattern."""
        interval, stop, char = np.arange(len(start)), start + size, np.zeros_like(start)
        for bit, zeros in self._levels:
            start, stop = (
                np.concatenate([zeros[end], zeros[-1] + end - zeros[end]])
                for end in (start, stop)
            )
            children = (
                np.tile(interval, 2),
                start,
                stop,
                np.concatenate([char, char | 1 << bit]),
            )
            interval, start, stop, char = [values[start < stop] for values in children]
        return interval, char

    def suffix(self, rank: int) -> np.ndarray:
        return self._text[self.order[rank] :]

    def shared_length(self, start: int, size: int, max_length: int) -> int:
        """Return the length of the longest common prefix of an interval's suffixes, capped at `max_length`."""
        first = self.suffix(start)[:max_length]
        last = self.suffix(start + size - 1)[:max_length]
        return int(np.append(first[: len(last)] != last[: len(first)], True).argmax())

    def interval(self, pattern: np.ndarray) -> tuple[int, int]:
        """Return the start and size of the suffix array interval for `pattern`."""
        target = pattern.astype(_SORT_KEY_DTYPE).tobytes()

        def get_prefix(offset: int) -> bytes:
            return self._spelt[offset : offset + len(pattern)].tobytes()

        start = bisect_left(self.order, target, key=get_prefix)
        return start, bisect_right(self.order, target, start, key=get_prefix) - start

    @cached_property
    def _spelt(self) -> np.ndarray:
        return self._text.astype(_SORT_KEY_DTYPE)


class _SearchStates(NamedTuple):
    """A batch of searches with `length` characters matched. `cursor` is the text offset of the next one to match."""

    search: np.ndarray
    cursor: np.ndarray
    length: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    size: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*batches, strict=True)))

    def take(self, selection: np.ndarray | slice) -> Self:
        return self._make(column[selection] for column in self)

    def advanced(self, step: int) -> Self:
        return self._replace(cursor=self.cursor + step)


class VocabularyIndex:
    """Finds pairs at edit distance 1 among distinct, non-empty `words`, which may contain any code points.

    A search skips ahead by binary search when its word has at least `long_stretch` characters left. This threshold
    affects performance only.
    """

    def __init__(self, words: Sequence[str], long_stretch: int = 1024) -> None:
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._firsts = lengths_to_offsets(self._lengths + 1)[:-1] + 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self._text = np.full(len(code_points) + len(words) + 1, _DELIMITER)
        self._text[run_positions(self._firsts, self._lengths)] = (
            np.unique(code_points, return_inverse=True)[1] + 1
        )
        self._delimiters = np.flatnonzero(self._text == _DELIMITER)
        self._long_stretch = long_stretch
        depth = int(self._lengths.max()) + 2
        self._transforms = {
            _LEFTWARD: _BurrowsWheelerTransform(self._text, depth),
            _RIGHTWARD: _BurrowsWheelerTransform(self._text[::-1], depth),
        }

    def near_pairs(
        self, word_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each of `word_ids` with the words formed by inserting a character or substituting a greater one.

        The first mismatch must be at a position in [`low`, `high`). A word of n characters has positions 0 to n, and
        each range must lie entirely within the first (n + 1) // 2 positions or within the rest. Ranges that cover all
        positions of all words therefore return each pair at edit distance 1 exactly once.
        """
        start = self._firsts[word_ids]
        length = self._lengths[word_ids]
        middle = start + (length + 1) // 2
        window = (start + low, start + high)
        hits = []
        for step, mask in (
            (_RIGHTWARD, window[0] >= middle),
            (_LEFTWARD, window[0] < middle),
        ):
            search_ids = np.flatnonzero(mask)
            fuzzy_start = middle - (step == _LEFTWARD)
            zero = np.zeros_like(search_ids)
            seeds = _SearchStates(
                search_ids,
                fuzzy_start[search_ids] - step,
                zero,
                zero,
                zero,
                zero + len(self._text),
            )
            exact_half = self._complete(seeds, -step)
            repositioned = exact_half._replace(cursor=fuzzy_start[exact_half.search])
            hits.append(
                self._complete(self._branches(repositioned, step, window), step)
            )
        hits = _SearchStates.joined(hits)
        return word_ids[hits.search], np.searchsorted(
            self._firsts, self._transforms[_LEFTWARD].order[hits.forward] + 1
        )

    def _extend(
        self, matches: _SearchStates, char: np.ndarray, step: int
    ) -> _SearchStates:
        matches = matches._replace(length=matches.length + 1)
        if step == _LEFTWARD:
            forward, size, num_smaller = self._transforms[step].follow(
                matches.forward, matches.size, char
            )
            return matches._replace(
                forward=forward, backward=matches.backward + num_smaller, size=size
            )
        backward, size, num_smaller = self._transforms[step].follow(
            matches.backward, matches.size, char
        )
        return matches._replace(
            forward=matches.forward + num_smaller, backward=backward, size=size
        )

    def _leap(
        self, matches: _SearchStates, step: int, to_branch: bool = False
    ) -> _SearchStates:
        """Advance matches that are far from their delimiter up to it, or to the next branch point if `to_branch`."""
        if self._lengths.max() < self._long_stretch:
            return matches
        next_delimiter = np.searchsorted(
            self._delimiters, matches.cursor + (step == _LEFTWARD)
        )
        remaining = abs(
            self._delimiters[next_delimiter - (step == _LEFTWARD)] - matches.cursor
        )
        matches = _SearchStates(*map(np.copy, matches))
        bwt = self._transforms[-step]
        opposite_bwt = self._transforms[step]
        starts, opposite_starts = (matches.forward, matches.backward)[::step]
        for i in np.flatnonzero(remaining >= self._long_stretch):
            start = starts[i]
            length = matches.length[i]
            count = remaining[i]
            if to_branch:
                count = (
                    bwt.shared_length(start, matches.size[i], length + count) - length
                )
            if to_branch and step == _LEFTWARD:
                # A character that extends a run is inserted at its right end, although the words diverge at its left.
                run_ends = np.flatnonzero(
                    np.diff(self._text[matches.cursor[i] + 1 :: step][: count + 1])
                )
                count = run_ends[-1] if len(run_ends) else count
            pattern = np.concatenate(
                [
                    bwt.suffix(start)[:length],
                    self._text[matches.cursor[i] :: step][:count],
                ]
            )
            starts[i], matches.size[i] = bwt.interval(pattern)
            opposite_starts[i], matches.length[i] = opposite_bwt.interval(
                pattern[::-1]
            )[0], len(pattern)
            matches.cursor[i] += step * count
        return matches

    def _complete(self, matches: _SearchStates, step: int) -> _SearchStates:
        """Extend the matches without edits and return those that reach their word's delimiter."""
        completed = [matches.take(slice(0))]
        matches = self._leap(matches, step)
        while len(matches.search):
            char = self._text[matches.cursor]
            matches = self._extend(matches, char, step)
            completed.append(matches.take((matches.size > 0) & (char == _DELIMITER)))
            matches = matches.take((matches.size > 0) & (char != _DELIMITER)).advanced(
                step
            )
        return _SearchStates.joined(completed)

    def _branches(
        self, exact: _SearchStates, step: int, window: tuple[np.ndarray, np.ndarray]
    ) -> _SearchStates:
        """Extend each exact match outward, branching on every indexed substitution or insertion within `window`."""

        def is_in_window(matches: _SearchStates, position: np.ndarray) -> np.ndarray:
            return (window[0][matches.search] <= position) & (
                position < window[1][matches.search]
            )

        branches = [exact.take(slice(0))]
        # The query word is itself indexed, so an interval of size 1 cannot contain another word.
        while len((exact := exact.take(exact.size > 1)).search):
            exact = self._leap(exact, step, to_branch=True)
            start = exact.forward if step == _LEFTWARD else exact.backward
            parent, char = self._transforms[step].letters(start, exact.size)
            extended = self._extend(exact.take(parent), char, step)
            query_char = self._text[extended.cursor]
            insert_pos = extended.cursor + (step == _LEFTWARD)
            is_substitution = (
                is_in_window(extended, extended.cursor)
                & (query_char != _DELIMITER)
                & (char > query_char)
            )
            is_insertion = (
                is_in_window(extended, insert_pos)
                & (char != _DELIMITER)
                & (char != self._text[insert_pos])
            )
            branches += [
                extended.take(is_substitution).advanced(step),
                extended.take(is_insertion),
            ]
            exact = extended.take(
                (char == query_char) & (query_char != _DELIMITER)
            ).advanced(step)
        return _SearchStates.joined(branches)
