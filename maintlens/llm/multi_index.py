"""Inverted multi-index (Babenko and Lempitsky 2012): two small codebooks whose product is a fine grid of cells."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_BATCH_SIZE = 1024


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision. Rows are rescaled first to avoid overflow when squaring."""
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pad_or_truncate(vectors: Sequence[np.ndarray], dim: int) -> np.ndarray:
    """Normalize variable-length vectors and stack them into a matrix, zero-padded or truncated to ``dim`` columns."""
    matrix = np.zeros((len(vectors), max([dim, *map(len, vectors)])))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return normalize_rows(matrix)[:, :dim]


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook for each half of a unit vector. A cell is a pair of codewords, one from each."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_codewords: int) -> "MultiIndex":
        """Train the codebooks by running k-means independently on each half of the sample vectors."""
        return cls(
            *[
                _kmeans(half, num_codewords)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            ]
        )

    @property
    def width(self) -> int:
        """Dimensionality of the input vectors."""
        return self.left.shape[1] + self.right.shape[1]

    def nearest_cells(self, vectors: np.ndarray, slack: float) -> Iterator[list[int]]:
        """For each vector, yield the cells within ``slack`` of its minimum squared distance, nearest first."""
        for start in range(0, len(vectors), _BATCH_SIZE):
            for left, right in zip(*self.detours(vectors[start : start + _BATCH_SIZE])):
                rows, columns = _argsort_within_slack(
                    left, slack
                ), _argsort_within_slack(right, slack)
                visited = multi_sequence(
                    left[rows].tolist(), right[columns].tolist(), slack
                )
                yield [
                    rows[row] * len(self.right) + columns[column]
                    for row, column in visited
                ]

    def detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return the squared vector-to-codeword distances minus each vector's minimum."""
        halves = np.hsplit(vectors, [self.left.shape[1]])
        distances = [
            _relative_squared_distances(half, codebook)
            for half, codebook in zip(halves, (self.left, self.right))
        ]
        return [matrix - matrix.min(axis=1, keepdims=True) for matrix in distances]

    def slack_needed(self, vectors: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the minimum slack each vector needs to probe the cell of its corresponding neighbour."""
        min_slack = np.zeros(len(vectors))
        for start in range(0, len(vectors), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            for query_dists, neighbour_dists in zip(
                self.detours(vectors[batch]), self.detours(neighbours[batch])
            ):
                min_slack[batch] += query_dists[
                    np.arange(len(query_dists)), neighbour_dists.argmin(axis=1)
                ]
        return min_slack


def multi_sequence(
    left: list[float], right: list[float], limit: float
) -> Iterator[tuple[int, int]]:
    """Yield index pairs from two ascending lists, ordered by the sum of their values, up to ``limit`` inclusive."""
    frontier = [(left[0] + right[0], 0, 0)]
    while frontier and frontier[0][0] <= limit:
        _, row, column = heapq.heappop(frontier)
        yield row, column
        if column + 1 < len(right):
            heapq.heappush(frontier, (left[row] + right[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(left):
            heapq.heappush(frontier, (left[row + 1] + right[0], row + 1, 0))


def _argsort_within_slack(excess_distances: np.ndarray, slack: float) -> list[int]:
    indices = np.flatnonzero(excess_distances <= slack)
    return indices[np.argsort(excess_distances[indices], kind="stable")].tolist()


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect the nearest centroid."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm. Centroids are initialized from the first points, so the input should be shuffled."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        batches = (
            points[start : start + _BATCH_SIZE]
            for start in range(0, len(points), _BATCH_SIZE)
        )
        labels = np.concatenate(
            [
                _relative_squared_distances(batch, centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
