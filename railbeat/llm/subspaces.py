"""Geometric primitives for the subspace pigeonhole similarity join.

Unit vectors with cosine similarity c have a squared distance of 2 - 2c, which is the sum of their
squared distances over any partition of the coordinates into blocks. If that distance budget is split
in proportion to block width, a similar pair is within the threshold of at least one block. Vectors
are randomly rotated first to spread variance evenly across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_AXES = 8

_CELL_WIDTH_IN_RADII = 4
_MIN_CELL_WIDTH = 1 / 64
_PAIRS_PER_BATCH = 1 << 17
_FLOAT64_TOLERANCE = 1e-12
_FLOAT32_TOLERANCE = 1e-6


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and matrix.

    Rows are scaled by powers of two, which preserves cosines and prevents overflow when squaring.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrix = (
            pc.list_flatten(vectors.take(indices))
            .to_numpy()
            .reshape(-1, length)
            .astype(float)
        )
        yield indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of two matrices."""
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _in_range(left: np.ndarray, right: np.ndarray, max_sq_dist: float) -> np.ndarray:
    scores = 2 * left @ right.T
    scores -= (right**2).sum(axis=1)
    return scores >= (left**2).sum(axis=1)[:, None] - max_sq_dist


def _range_join(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split `left` recursively as in a k-d tree, comparing each half to nearby `right` rows only."""
    if not len(left):
        return
    low = points[left].min(axis=0)
    high = points[left].max(axis=0)
    right = right[
        ((points[right] - points[right].clip(low, high)) ** 2).sum(axis=1)
        <= max_sq_dist
    ]
    if (len(left) - 1) * len(right) <= _PAIRS_PER_BATCH:
        yield left, right, _in_range(points[left], points[right], max_sq_dist)
        return
    for half in np.array_split(
        left[np.argsort(points[left, (high - low).argmax()])], 2
    ):
        yield from _range_join(points, half, right, max_sq_dist)


class SubspaceIndex:
    """Finds pairs with similarity >= `min_cosine` using blocks of `width` rotated coordinates."""

    def __init__(self, min_cosine: float, width: int, seed: int = 0) -> None:
        self.min_cosine = min_cosine
        self._width = width
        self._seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    def blocks(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Normalize and rotate the rows, then split them into blocks. The last may be narrower."""
        dimensions = matrix.shape[1]
        if dimensions not in self._rotations:
            gaussian = np.random.default_rng(self._seed).normal(
                size=(dimensions, dimensions)
            )
            self._rotations[dimensions] = np.linalg.qr(gaussian)[0]
        rotated = _normalize_rows(matrix) @ self._rotations[dimensions]
        return np.split(rotated, range(self._width, dimensions, self._width), axis=1)

    def _budget(self, block: np.ndarray, dimensions: int) -> float:
        return (2 - 2 * self.min_cosine) * block.shape[
            1
        ] / dimensions + _FLOAT64_TOLERANCE

    def cells(
        self, matrix: np.ndarray, num_axes: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (rows, points, cells, replica masks) for a grid on each block's first `num_axes` axes.

        Each row is assigned to its own cell and replicated to lower cells within the search radius.
        Its replica mask has a bit set for each axis on which it was shifted down. A pair in range
        shares exactly one cell in which the two masks have no bits in common.
        """
        for block in self.blocks(matrix):
            radius = np.sqrt(self._budget(block, matrix.shape[1]) + _FLOAT64_TOLERANCE)
            cell_width = max(_CELL_WIDTH_IN_RADII * radius, _MIN_CELL_WIDTH)
            rows = np.arange(len(block))
            cells, replica_masks = np.zeros((2, len(block)), np.int64)
            for axis, values in enumerate(block.T[:num_axes]):
                grid_coords = np.floor(values[rows] / cell_width).astype(np.int64)
                near_edge = np.flatnonzero(
                    values[rows] - radius < grid_coords * cell_width
                )
                cells = cells * 256 + grid_coords
                rows = np.append(rows, rows[near_edge])
                cells = np.append(cells, cells[near_edge] - 1)
                replica_masks = np.append(
                    replica_masks, replica_masks[near_edge] | 1 << axis
                )
            yield rows, block[rows].astype(np.float32), cells, replica_masks

    def candidates(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray, dimensions: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Range-join two sets of row indices into a block's `points`, allowing for rounding error.

        Yields batches of left indices, right indices, and a mask of the pairs that are in range.
        """
        max_sq_dist = self._budget(points, dimensions) + _FLOAT32_TOLERANCE
        return _range_join(points.astype(float), left, right, max_sq_dist)

    def links(
        self, left: np.ndarray, right: np.ndarray, block_index: int
    ) -> np.ndarray:
        """Return a mask of similar full-vector pairs whose first in-range block is `block_index`."""
        is_match = cosine_similarities(left, right) >= self.min_cosine
        for i, pair in enumerate(
            zip(self.blocks(left)[: block_index + 1], self.blocks(right))
        ):
            is_match &= _in_range(*pair, self._budget(pair[0], left.shape[1])) == (
                i == block_index
            )
        return is_match


class Cliques:
    """Balls around the dense clusters in `sample`, small enough that all pairs in a ball match.

    `crowd` is the minimum cluster size. Pairs within a ball are counted without being compared.
    The choice of balls does not affect the results.
    """

    def __init__(self, sample: pa.Array, min_cosine: float, crowd: int) -> None:
        self._inside = np.sqrt((1 + min_cosine) / 2) + _FLOAT64_TOLERANCE
        self._centres: dict[int, list[np.ndarray]] = {}
        for _, matrix in group_by_dimension(sample):
            adjacency = cosine_similarities(matrix, matrix) >= min_cosine
            unassigned = np.ones(len(matrix), bool)
            for row in np.argsort(-adjacency.sum(axis=1)):
                if (members := adjacency[row] & unassigned).sum() >= crowd:
                    centroid = _normalize_rows(matrix[members]).mean(axis=0)
                    self._centres.setdefault(len(centroid), []).append(centroid)
                    unassigned &= ~members

    def of(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's clique ID, numbered from 1 per dimensionality, or 0 for none."""
        clique_ids = np.zeros(len(vectors), np.int32)
        for indices, matrix in group_by_dimension(vectors):
            if centroids := self._centres.get(matrix.shape[1]):
                is_member = (
                    cosine_similarities(matrix, np.array(centroids)) >= self._inside
                )
                clique_ids[indices] = is_member.any(axis=1) * (
                    is_member.argmax(axis=1) + 1
                )
        return clique_ids
