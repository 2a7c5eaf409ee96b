"""A vantage-point tree over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

Each node partitions its points by their distance from a vantage point. By the triangle inequality,
a query's neighbours are about as far from that point as the query is, so a search follows both
branches only if the query lies near the boundary. Traversal is vectorized over arrays of queries.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from streetledger.llm.words import splitmix64

ALL_BITS_MASK = (1 << 64) - 1
TIE_BREAK_BITS = 56
MIN_BRANCH_FRACTION = 0.25


class _Node(NamedTuple):
    """An internal node. Points ranked below `cut` go `inside`. A child is a node or a leaf id."""

    vantage: np.uint64
    cut: int
    inside: "_Node | int"
    outside: "_Node | int"


class VantageTree:
    """A tree over distinct `points`, up to `leaf_size` per leaf, comparing the bits in `mask`."""

    def __init__(self, points: np.ndarray, leaf_size: int, mask: int = ALL_BITS_MASK):
        self.mask = np.uint64(mask)
        self.root = self._grow(points, leaf_size, count())

    def _distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)

    def _ranks(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        """Return sort keys of distance plus a hash tie-breaker, so equidistant points can split."""
        distances = self._distances(points, vantage).astype(np.uint64)
        return distances << np.uint64(TIE_BREAK_BITS) | splitmix64(points) >> np.uint64(
            64 - TIE_BREAK_BITS
        )

    def _grow(
        self, points: np.ndarray, leaf_size: int, leaf_ids: Iterator[int]
    ) -> _Node | int:
        if len(points) <= max(leaf_size, 2):
            return next(leaf_ids)
        vantage = points[splitmix64(points + np.uint64(len(points))).argmin()]
        ranks = self._ranks(points, vantage)
        median = int(np.partition(ranks, len(ranks) // 2)[len(ranks) // 2])
        # Splitting between two distances prunes better than splitting points tied at the median.
        candidate_cuts = [
            (median >> TIE_BREAK_BITS) + step << TIE_BREAK_BITS for step in (0, 1)
        ]
        imbalance, cut = min(
            (abs(np.mean(ranks < cut) - 0.5), cut) for cut in candidate_cuts
        )
        cut = cut if imbalance <= 0.5 - MIN_BRANCH_FRACTION else median
        subsets = points[ranks < cut], points[ranks >= cut]
        return _Node(
            vantage,
            cut,
            *(self._grow(subset, leaf_size, leaf_ids) for subset in subsets)
        )

    def visits(
        self, queries: np.ndarray, radius: int | None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf id with the indices of queries that may be within `radius` of its points.

        If `radius` is None, each query is routed only to the leaf that would contain it.
        """
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
                continue
            if radius is None:
                inside = self._ranks(queries[indices], node.vantage) < node.cut
                outside = ~inside
            else:
                distances = self._distances(queries[indices], node.vantage)
                inside = distances <= (node.cut - 1 >> TIE_BREAK_BITS) + radius
                outside = distances >= (node.cut >> TIE_BREAK_BITS) - radius
            stack += (node.outside, indices[outside]), (node.inside, indices[inside])

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each point is assigned to."""
        leaf_ids = np.empty(len(points), int)
        for leaf_id, indices in self.visits(points, None):
            leaf_ids[indices] = leaf_id
        return leaf_ids
