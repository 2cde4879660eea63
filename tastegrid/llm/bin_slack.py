"""Bin packing by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002), on a histogram of lengths.

Each window starts with the longest remaining piece, and a subset-sum search fills the rest as tightly as
the remaining lengths allow. That pattern is then repeated while enough pieces remain, so the running time
depends on the window capacity rather than on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """The number of `pieces` of each length in one window, and the number of `windows` packed that way."""

    pieces: Counter[int]
    windows: int


def plan_windows(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack every piece exactly once. `histogram` maps each length up to `capacity` to its count."""
    remaining = {length: count for length, count in histogram.items() if count}
    lengths, patterns = sorted(remaining), []
    while lengths:
        longest = lengths[-1]
        free_capacity = capacity - longest
        candidate_lengths = reversed(lengths[: bisect_right(lengths, free_capacity)])
        pieces = solve_subset_sum(
            (
                (length, remaining[length] - (length == longest))
                for length in candidate_lengths
            ),
            free_capacity,
        )
        pieces[longest] += 1
        num_windows = min(
            remaining[length] // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            remaining[length] -= count * num_windows
            if not remaining[length]:
                lengths.remove(length)
        patterns.append(PackingPattern(pieces, num_windows))
    return patterns


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return how many of each (length, count) give the largest sum within `capacity`, preferring earlier lengths.

    Bit n of `reachable` is set if some subset sums to n. Each count is split into batches of 1, 2, 4 and so on
    (binary decomposition), which can be combined into any smaller count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, available in length_counts:
        remaining = min(available, capacity // length)
        batch_size = 1
        while remaining:
            count = min(batch_size, remaining)
            history.append((length, count, reachable))
            reachable |= (reachable << length * count) & capacity_mask
            remaining = remaining - count
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break

    target_sum = reachable.bit_length() - 1
    selected = Counter()
    for length, count, prev_reachable in reversed(history):
        if not prev_reachable >> target_sum & 1:
            selected[length] += count
            target_sum -= length * count
    return selected
