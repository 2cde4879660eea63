"""Adaptive prefix filtering of sets (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).

Shingles are ordered globally, rarest first. At most `slack` of a set's shingles can be missing from a similar set,
so two similar sets share a shingle among the first `slack + 1` of each, and `m` shingles among the first
`slack + m`. A longer prefix scans more postings but produces fewer candidates, and this trade-off is made
per set. Extending both prefixes by one shingle increases the overlap required for verification by one.

These functions operate on a bounded number of sets stored as Arrow lists. `near_duplicates` handles partitioning.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastegrid.llm.words import (
    lengths_to_offsets,
    run_positions,
    shingle_hashes,
    split_words,
)
from tastegrid.operators.graphs.components import local_connected_components

# Cost of comparing one shingle during verification, relative to reading one posting list entry.
_VERIFY_COST = 1 / 16

_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's `width`-word shingles, after ASCII lowercasing."""
    encoded_words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = encoded_words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded_words.indices.to_numpy()
    ]
    shingles = shingle_hashes(word_hashes, width)
    sets = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if stop - start < width:
            sets.append(shingle_hashes(word_hashes[start:stop], width))
        else:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            sets.append(
                sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            )
    return sets


def as_lists(sets: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, sets))).astype(np.int32), np.concatenate(sets)
    )


def slack(size: np.ndarray | int, threshold_pct: int) -> np.ndarray | int:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return size * (100 - threshold_pct) // 100


def choose_min_matches(frequencies: np.ndarray, threshold_pct: int) -> int:
    """Return the overlap `m` with the lowest estimated cost, given a set's shingle frequencies in prefix order.

    The number of postings scanned is the sum of the prefix's frequencies. Each candidate requires `m` postings,
    which bounds the number of candidates, and the cost of verifying one is proportional to the set's size.
    """
    posting_counts = np.cumsum(frequencies)[slack(len(frequencies), threshold_pct) :]
    max_candidates = posting_counts / np.arange(1, len(posting_counts) + 1)
    return 1 + int(
        np.argmin(posting_counts + max_candidates * _VERIFY_COST * len(frequencies))
    )


class Cell(NamedTuple):
    """A batch of sets with their full `sizes`, prefix `lengths`, and prefix `shingles` flattened into one array."""

    nodes: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "Cell":
        nodes, sizes, prefixes = members.flatten()
        lengths = prefixes.value_lengths().to_numpy().astype(np.int64)
        return cls(
            nodes.to_numpy(), sizes.to_numpy(), lengths, prefixes.flatten().to_numpy()
        )

    def postings(self, row_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingles of the sets selected by `row_mask`, and each shingle's row index."""
        lengths = self.lengths * row_mask
        shingles = self.shingles[
            run_positions(lengths_to_offsets(self.lengths)[:-1], lengths)
        ]
        order = np.argsort(shingles)
        return shingles[order], np.repeat(np.arange(len(lengths)), lengths)[order]


def candidate_pair_mask(
    left: Cell, right: Cell, threshold_pct: int, same_cell: bool
) -> np.ndarray:
    """Return a mask of pairs whose Jaccard similarity could reach `threshold_pct`. It is exact for complete sets.

    All matches for the prefix that ends earlier in the global order lie within the other prefix. Only its suffix
    can add to the overlap, so the additional overlap is bounded by the longer of the two suffixes.
    """
    min_sizes = np.minimum.outer(left.sizes, right.sizes)
    max_sizes = np.maximum.outer(left.sizes, right.sizes)
    candidates = 100 * min_sizes >= threshold_pct * max_sizes
    if same_cell:
        candidates = np.triu(candidates, 1)
    if candidates.any():
        max_suffix = np.maximum.outer(
            left.sizes - left.lengths, right.sizes - right.lengths
        )
        candidates &= (100 + threshold_pct) * (
            _shared(left, right, candidates) + max_suffix
        ) >= threshold_pct * (min_sizes + max_sizes)
    return candidates


def all_links(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Return the edges in `linked` as a (2, num_edges) array of node IDs."""
    rows, columns = np.nonzero(linked)
    return np.stack([left[rows], right[columns]])


def spanning_links(
    left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> np.ndarray:
    """Return at most one edge per node, with the same format and connected components as `all_links`."""
    nodes, endpoints = np.unique(
        all_links(left, right, linked).reshape(-1), return_inverse=True
    )
    roots = nodes[local_connected_components(*endpoints.reshape(2, -1), len(nodes))]
    return np.stack([roots, nodes])[:, roots != nodes]


def _shared(left: Cell, right: Cell, pair_mask: np.ndarray) -> np.ndarray:
    """Count shared prefix shingles per pair. Counts are only guaranteed for pairs in `pair_mask`."""
    postings = left.postings(pair_mask.any(axis=1)), right.postings(
        pair_mask.any(axis=0)
    )
    common_shingles = np.intersect1d(postings[0][0], postings[1][0])
    counts = np.zeros(pair_mask.shape, np.int64)
    for start in range(0, len(common_shingles), _COLUMN_BATCH_SIZE):
        columns = common_shingles[start : start + _COLUMN_BATCH_SIZE]
        left_matrix, right_matrix = (
            _build_incidence_matrix(*side, num_rows, columns)
            for side, num_rows in zip(postings, pair_mask.shape, strict=True)
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _build_incidence_matrix(
    shingles: np.ndarray, row_indices: np.ndarray, num_rows: int, columns: np.ndarray
) -> np.ndarray:
    batch_slice = slice(
        np.searchsorted(shingles, columns[0]),
        np.searchsorted(shingles, columns[-1], side="right"),
    )
    column_indices = np.searchsorted(columns, shingles[batch_slice])
    is_match = columns[column_indices] == shingles[batch_slice]
    matrix = np.zeros((num_rows, len(columns)), np.float32)
    matrix[row_indices[batch_slice][is_match], column_indices[is_match]] = 1
    return matrix
