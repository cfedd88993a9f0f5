"""Vantage-point trees over 64-bit fingerprints (Yianilos, SODA 1993), with overlapping branches.

A node assigns fingerprints near its vantage point to the inner branch and the rest to the outer branch. By the
triangle inequality, the distances of two fingerprints from the vantage point differ by at most the distance between
them. The inner branch therefore extends past the radius by an overlap margin (`shell`) equal to the search distance.
Every close pair then shares a branch, so no cross-branch comparisons are needed.

Hamming distances over all 64 bits concentrate around 32, so a 4-bit margin holds a third of all fingerprints. To
avoid this, there is one tree per band of bits: a pair within 4 bits is within 1 bit on one of three bands, and that
band's tree needs only a 1-bit margin. When a band no longer separates the fingerprints, a node falls back to all bits.

No vantage point can split a dense cluster of near duplicates, and most of its pairs are redundant for connectivity.
Such leaves use breadth-first search instead: each point is compared only with the unvisited set, which shrinks quickly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

ALL_BITS = (1 << 64) - 1

_LEAF_POINTS = 1024
_CANDIDATES = 8
_TRIAL_POINTS = 512
_MIN_SAMPLE = 24
_PAIRS_PER_STEP = 1 << 17


class Node(NamedTuple):
    vantage: np.uint64
    mask: np.uint64
    radius: int
    shell: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points in the inner and outer branches."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.radius + self.shell, distances > self.radius


@dataclass(frozen=True)
class VantagePointTree:
    """Finds all pairs within Hamming distance `max_distance` that are within `band_distance` on the `band` bits."""

    band: int
    band_distance: int
    max_distance: int

    def shards(
        self, points: np.ndarray, sample: np.ndarray, max_leaf_fraction: float
    ) -> Iterator[np.ndarray]:
        """Build a tree on `sample`, splitting down to `max_leaf_fraction` of it, and yield each leaf's point indices."""
        max_leaf_samples = max(
            max_leaf_fraction * len(sample), min(_MIN_SAMPLE, len(sample) / 2)
        )
        stack = [(np.arange(len(points)), sample)]
        while stack:
            indices, sample = stack.pop()
            if len(sample) > max_leaf_samples and (node := self._best_node(sample)):
                branch_masks = zip(
                    node.branches(points[indices]), node.branches(sample)
                )
                stack += [
                    (indices[point_mask], sample[sample_mask])
                    for point_mask, sample_mask in branch_masks
                ]
            else:
                yield indices

    def close_pairs(
        self, points: np.ndarray, n_left: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of close index pairs, lower index first. Pairs in an overlap margin appear more than once.

        If `n_left` is set, yield only pairs between the first `n_left` points and the rest.
        """
        for indices in self._leaves(points):
            yield from self._compare(points, indices, n_left)

    def connecting_pairs(
        self, points: np.ndarray, n_left: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of close pairs that connect everything `close_pairs` does, with far fewer in dense clusters."""
        for indices in self._leaves(points):
            is_dense = len(indices) > _LEAF_POINTS
            yield from (
                self._flood(points, indices)
                if is_dense
                else self._compare(points, indices, n_left)
            )

    def _leaves(self, points: np.ndarray) -> Iterator[np.ndarray]:
        stack = [np.arange(len(points))]
        while stack:
            indices = stack.pop()
            if len(indices) > _LEAF_POINTS and (
                node := self._best_node(points[indices])
            ):
                stack += [
                    indices[point_mask] for point_mask in node.branches(points[indices])
                ]
            else:
                yield indices

    def _compare(
        self, points: np.ndarray, indices: np.ndarray, n_left: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left_idx, right_idx = (
            (indices, indices)
            if n_left is None
            else np.split(indices, [indices.searchsorted(n_left)])
        )
        right_points = points[right_idx]
        batch_size = 1 + _PAIRS_PER_STEP // (1 + len(right_idx))
        for batch_idx in (
            left_idx[start : start + batch_size]
            for start in range(0, len(left_idx), batch_size)
        ):
            offset = right_idx.searchsorted(batch_idx[0])
            matches = np.flatnonzero(
                np.bitwise_count(points[batch_idx, None] ^ right_points[offset:])
                <= self.max_distance
            )
            row, column = np.divmod(matches, len(right_idx) - offset)
            left = batch_idx[row]
            right = right_idx[offset + column]
            yield left[left < right], right[left < right]

    def _flood(
        self, points: np.ndarray, unvisited: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the edges of a spanning forest using breadth-first search. Two visited points are never compared."""
        frontier = unvisited[:0]
        candidates = points[unvisited]
        while len(unvisited):
            if not len(frontier):
                frontier = unvisited[:1]
                unvisited = unvisited[1:]
                candidates = candidates[1:]
            batch_size = 1 + _PAIRS_PER_STEP // (1 + len(unvisited))
            batch_idx = frontier[:batch_size]
            frontier = frontier[batch_size:]
            is_close = (
                np.bitwise_count(points[batch_idx, None] ^ candidates)
                <= self.max_distance
            )
            if is_close.any():
                is_neighbor = is_close.any(axis=0)
                yield batch_idx[is_close[:, is_neighbor].argmax(axis=0)], unvisited[
                    is_neighbor
                ]
                frontier = np.append(frontier, unvisited[is_neighbor])
                unvisited = unvisited[~is_neighbor]
                candidates = candidates[~is_neighbor]

    def _best_node(self, points: np.ndarray) -> Node | None:
        """Choose the vantage point and radius that minimize pairwise comparisons, or None if no split saves enough."""
        sample = points[:: max(1, len(points) // _TRIAL_POINTS)]
        candidates = sample[:: max(1, len(sample) // _CANDIDATES)]
        for mask, margin in (np.uint64(self.band), self.band_distance), (
            np.uint64(ALL_BITS),
            self.max_distance,
        ):
            distances = (
                np.bitwise_count((candidates[:, None] ^ sample) & mask)
                + 65 * np.arange(len(candidates))[:, None]
            )
            cum_counts = (
                np.bincount(distances.ravel(), minlength=65 * len(candidates))
                .reshape(-1, 65)
                .cumsum(axis=1)
            )
            pair_counts = (
                cum_counts[:, margin:] ** 2
                + (len(sample) - cum_counts[:, : 65 - margin]) ** 2
            )
            if pair_counts.min() < 0.9 * len(sample) ** 2:
                best_idx, radius = np.unravel_index(
                    pair_counts.argmin(), pair_counts.shape
                )
                return Node(candidates[best_idx], mask, int(radius), margin)
        return None


def build_trees(max_distance: int) -> list[VantagePointTree]:
    """Build one tree per band of bits. Together they find every pair within Hamming distance `max_distance`."""
    if not 0 <= max_distance <= 64:
        raise ValueError("The distance must be between 0 and 64 bits")
    n_trees = max_distance // 2 + 1
    bounds = [64 * i // n_trees for i in range(n_trees + 1)]
    return [
        VantagePointTree(
            (1 << high) - (1 << low), max_distance // n_trees, max_distance
        )
        for low, high in pairwise(bounds)
    ]
