"""Vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over one shard's vectors.

The tree is stored implicitly in the row order. Each node is a row range: the vantage point first, then the
nearer half of the remaining rows, then the farther half. The vantage row stores the radius separating the
halves, and a range whose first row has no radius is a leaf. By the triangle inequality, a query's distance
to that boundary is a lower bound on its distance to any row on the other side.
"""

from dataclasses import dataclass

import numpy as np

# From this node id on, child ids would overflow int64.
_MAX_NODE_ID = 2**62

# Floating-point tolerance applied to every bound so that a true neighbour is never pruned.
_ROUNDING_TOLERANCE = 1e-10

_MAX_BATCH_VALUES = 2**21

# Largest lower bound explored in each search phase, as a fraction of the current k-th distance.
_SEARCH_PHASES = (0, 1 / 16, 1)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _select_vantage_point(points: np.ndarray) -> int:
    """Return the index of the point farthest from the centroid, since peripheral points give the best splits."""
    return int(np.argmax(distances(points, points.mean(axis=0))))


@dataclass(frozen=True)
class Router:
    """Routes vectors to regions (leaves) using the vantage points and radii of a tree's top levels.

    The root is node 1. Rows within the radius of node n go to node 2n, and the rest go to node 2n + 1.
    """

    splits: dict[int, tuple[np.ndarray, float]]

    @classmethod
    def fit(cls, sample: np.ndarray, max_region_rows: float) -> "Router":
        """Split the sample until each node holds at most `max_region_rows` rows or only identical vectors."""
        splits, stack = {}, [(1, sample)]
        while stack:
            node, points = stack.pop()
            vantage_point = points[_select_vantage_point(points)].copy()
            dists = distances(points, vantage_point)
            if len(points) > max_region_rows and dists.any() and node < _MAX_NODE_ID:
                radius = min(np.median(dists), dists[dists < dists.max()].max())
                splits[node] = vantage_point, float(radius)
                stack += [
                    (2 * node, points[dists <= radius]),
                    (2 * node + 1, points[dists > radius]),
                ]
        return cls(splits)

    def regions(
        self, vectors: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each vector's index with the regions that may be within its distance limit, containing region first."""
        matches = []
        stack = [(1, np.arange(len(vectors)), np.zeros(len(vectors), bool))]
        while stack:
            node, rows, is_outside = stack.pop()
            if node not in self.splits or not len(rows):
                matches.append(np.stack([rows, np.full(len(rows), node), is_outside]))
                continue
            vantage_point, radius = self.splits[node]
            dists = distances(vectors[rows], vantage_point)
            may_cross = np.abs(dists - radius) <= limits[rows] + _ROUNDING_TOLERANCE * (
                dists + radius
            )
            for child, in_child in (
                (2 * node, dists <= radius),
                (2 * node + 1, dists > radius),
            ):
                stack.append(
                    (
                        child,
                        rows[in_child | may_cross],
                        (is_outside | ~in_child)[in_child | may_cross],
                    )
                )
        rows, regions, is_outside = np.hstack(matches)
        order = np.argsort(is_outside, kind="stable")
        return rows[order], regions[order]


def build_tree_layout(
    vectors: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row permutation that encodes the tree and the split radius at each position (NaN for leaf rows)."""
    order = np.arange(len(vectors))
    radii = np.full(len(vectors), np.nan)
    stack = [(0, len(vectors))]
    while stack:
        start, stop = stack.pop()
        if stop - start <= max(leaf_size, 2):
            continue
        points = vectors[order[start:stop]]
        vantage_idx = _select_vantage_point(points)
        dists = distances(points, points[vantage_idx])
        dists[vantage_idx] = -1
        sorted_idx = np.argsort(dists, kind="stable")
        middle = _split_index(start, stop)
        order[start:stop], radii[start] = (
            order[start:stop][sorted_idx],
            dists[sorted_idx[middle - start]],
        )
        stack += [(start + 1, middle), (middle, stop)]
    return order, radii


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree stored as rows in the order returned by `build_tree_layout`."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray


class KnnSearch:
    """Finds the `k` nearest neighbours of each query within that query's distance limit.

    A branch is pruned if its lower bound times `relaxation` exceeds the current k-th distance. The n-th distance
    returned is therefore at most `relaxation` times the true one, and a value of 1 gives an exact search.

    `ids` and `distances` have one row per query, sorted by distance and then id, and padded with
    distances beyond the limit. `compared` is the number of (query, row) pairs evaluated.
    """

    def __init__(
        self,
        tree: VantageTree,
        queries: np.ndarray,
        limits: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        self._beyond = np.nextafter(limits, np.inf)[:, None]
        self.ids, self.distances = np.zeros((len(queries), k), np.int64), np.repeat(
            self._beyond, k, axis=1
        )
        self.compared = 0
        # Finding close neighbours early improves pruning, so search in phases of increasing lower bound:
        # each query's own leaf, then nearby branches, then the rest.
        query_idx = np.arange(len(queries))
        zeros = np.zeros(len(queries))
        self._done_up_to = zeros - 1
        for fraction in _SEARCH_PHASES:
            self._wave_up_to = fraction * self.distances[:, -1] if fraction else zeros
            self._visit(0, len(tree.ids), query_idx, zeros)
            self._done_up_to = self._wave_up_to

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and distance of each neighbour found, excluding padding."""
        valid_idx = np.nonzero(self.distances < self._beyond)
        return valid_idx[0], self.ids[valid_idx], self.distances[valid_idx]

    def _visit(
        self, start: int, stop: int, query_idx: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        is_active = lower_bounds <= np.minimum(
            self._wave_up_to[query_idx],
            self.distances[query_idx, -1] / self._relaxation,
        )
        query_idx = query_idx[is_active]
        lower_bounds = lower_bounds[is_active]
        if not len(query_idx):
            return
        new_query_idx = query_idx[lower_bounds > self._done_up_to[query_idx]]
        radius = self._tree.radii[start]
        if np.isnan(radius):
            self._offer(slice(start, stop), new_query_idx)
            return
        self._offer(slice(start, start + 1), new_query_idx)
        dists = distances(self._queries[query_idx], self._tree.vectors[start])
        tolerance = _ROUNDING_TOLERANCE * (dists + radius)
        middle = _split_index(start, stop)
        self._visit(
            start + 1,
            middle,
            query_idx,
            np.maximum(lower_bounds, dists - radius - tolerance),
        )
        self._visit(
            middle,
            stop,
            query_idx,
            np.maximum(lower_bounds, radius - dists - tolerance),
        )

    def _offer(self, rows: slice, query_idx: np.ndarray) -> None:
        """Prefilter pairs with a matrix product, compute exact candidate distances, and merge them into the top k."""
        vectors = self._tree.vectors[rows]
        ids = self._tree.ids[rows]
        queries = self._queries[query_idx]
        self.compared += len(vectors) * len(query_idx)
        sq_norm_sums = np.add.outer(
            np.square(queries).sum(axis=1), np.square(vectors).sum(axis=1)
        )
        sq_lower_bounds = (
            sq_norm_sums * (1 - _ROUNDING_TOLERANCE) - 2 * queries @ vectors.T
        )
        is_candidate = sq_lower_bounds <= np.square(self.distances[query_idx, -1:])
        has_candidates = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidates]
        queries = queries[has_candidates]
        is_candidate = is_candidate[has_candidates]

        exact_dists = np.full(is_candidate.shape, np.inf)
        pairs = np.argwhere(is_candidate)
        for batch in np.array_split(
            pairs, 1 + len(pairs) * vectors.shape[1] // _MAX_BATCH_VALUES
        ):
            exact_dists[batch[:, 0], batch[:, 1]] = distances(
                queries[batch[:, 0]], vectors[batch[:, 1]]
            )
        all_distances = np.hstack([self.distances[query_idx], exact_dists])
        all_ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, is_candidate.shape)]
        )
        top_k = np.lexsort((all_ids, all_distances))[:, : self._k]
        self.distances[query_idx] = np.take_along_axis(all_distances, top_k, axis=1)
        self.ids[query_idx] = np.take_along_axis(all_ids, top_k, axis=1)
