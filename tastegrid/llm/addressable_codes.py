"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of every value,
level 1 the second chunk of the values that need one, and so on. A continuation bitmap flags the values with
more chunks. The rank of a position (the number of set bits before it) is its position in the next level. A rank
directory reduces that count to one short read, so a lookup takes three reads per level and decodes nothing else.

The layout uses little-endian 64-bit words: the number of levels; the width and length of each level; then each
level's chunks, followed (except for the last level) by its bitmap and rank directory.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

WORD = np.dtype("<u8")

# The rank directory samples every 512th position, an overhead of one eighth of the bitmap size.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_FLAG_BIT_COST = 1 + 1 / _BLOCK_WORDS

# Returns the words in the range [start, stop).
WordReader = Callable[[int, int], np.ndarray]


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the per-level chunk widths that minimize encoded size, by dynamic programming over bit positions."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        candidates = []
        for stop in range(start + 1, max_bits + 1):
            cost = 64 / (64 // (stop - start)) + (
                _FLAG_BIT_COST if stop < max_bits else 0
            )
            candidates.append(
                (
                    counts_by_bit[start] * cost + best[stop][0],
                    [stop - start, *best[stop][1]],
                )
            )
        best[start] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit `values` as an array of 64-bit words."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = _pad_to_multiple(
                np.packbits(has_next_chunk, bitorder="little"), _BLOCK_BITS // 8
            ).view(WORD)
            block_popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=WORD)
            )
            sections += [bitmap, np.cumsum(block_popcounts) - block_popcounts]
            values = values.compress(has_next_chunk) >> width
    return np.concatenate([np.array(header, WORD), *sections])


@dataclass(frozen=True)
class _Level:
    width: int
    length: int
    chunks_at: int

    @property
    def per_word(self) -> int:
        return 64 // self.width

    @property
    def bitmap_at(self) -> int:
        return self.chunks_at + _ceil_div(self.length, self.per_word)

    @property
    def directory_at(self) -> int:
        return self.bitmap_at + _ceil_div(self.length, _BLOCK_BITS) * _BLOCK_WORDS

    @property
    def end(self) -> int:
        return self.directory_at + _ceil_div(self.length, _BLOCK_BITS)


class AddressableCode:
    """Random-access reader for an encoded integer array. Fetches only the words that each lookup needs."""

    def __init__(self, read_words: WordReader) -> None:
        self._read = read_words
        offset = 1 + 2 * int(read_words(0, 1)[0])
        self._levels: list[_Level] = []
        for width, length in read_words(1, offset).reshape(-1, 2).tolist():
            self._levels.append(_Level(width, length, offset))
            offset = self._levels[-1].end

    def __len__(self) -> int:
        return self._levels[0].length

    def __getitem__(self, position: int) -> int:
        return int(self.between(position, position + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at positions [start, stop)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"positions {start} to {stop} are not among {len(self)}")
        return self._from_level(0, int(start), int(stop))

    def _from_level(self, level_index: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[level_index]
        first_word, offset = divmod(start, level.per_word)
        words = self._read(
            level.chunks_at + first_word,
            level.chunks_at + _ceil_div(stop, level.per_word),
        )
        values = _unpack(words, level.width)[offset : offset + stop - start]
        if level_index + 1 == len(self._levels) or start == stop:
            return values

        block, offset = divmod(start, _BLOCK_BITS)
        bitmap = self._read(
            level.bitmap_at + block * _BLOCK_WORDS,
            level.bitmap_at + _ceil_div(stop, 64),
        )
        has_next_chunk = np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(
            bool
        )
        continued_indices = np.flatnonzero(
            has_next_chunk[offset : offset + stop - start]
        )
        if len(continued_indices):
            rank_offset = level.directory_at + block
            rank = int(self._read(rank_offset, rank_offset + 1)[0]) + int(
                has_next_chunk[:offset].sum()
            )
            values[continued_indices] |= (
                self._from_level(level_index + 1, rank, rank + len(continued_indices))
                << level.width
            )
        return values


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks into words, starting at the least significant bits. Chunks never cross a word boundary."""
    columns = _pad_to_multiple(chunks, 64 // width).reshape(-1, 64 // width).T
    words = np.zeros(columns.shape[1], WORD)
    for slot, column in enumerate(columns):
        words |= column.astype(WORD) << slot * width
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    shifts = np.arange(64 // width, dtype=WORD) * width
    return (words[:, None] >> shifts).astype("<u4").reshape(-1) & np.uint32(
        (1 << width) - 1
    )
