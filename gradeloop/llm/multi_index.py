"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and the pair of nearest codewords identifies its cell.

A dense cluster of near-duplicates would land in one cell and need a quadratic number of
comparisons. Each dense cluster found in the sample therefore gets a dedicated cell, numbered after
the grid cells: a ball around its centre with a radius of half the angular threshold. All vectors in
such a ball are within the threshold of each other, so they are linked without being compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_CODEWORDS = 4096
_DENSE_CLUSTER_SEEDS = 2048
_DENSE_CLUSTER_MIN_ROWS = 32
_MARGIN = 1e-9
_MAX_CHUNK_VALUES = 1 << 21


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in double precision, avoiding overflow; zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def split_into_chunks(rows: np.ndarray, num_targets: int) -> list[np.ndarray]:
    """Split `rows` so that each chunk's pairwise matrix with `num_targets` vectors stays small."""
    return np.array_split(
        rows, max(1, min(len(rows), len(rows) * num_targets // _MAX_CHUNK_VALUES))
    )


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's own squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _find_nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    chunks = split_into_chunks(points, len(codebook))
    return np.concatenate(
        [_codeword_distances(chunk, codebook).argmin(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, num_clusters: int, iterations: int = 10) -> np.ndarray:
    codebook = points[:num_clusters].copy()
    for _ in range(iterations):
        assignments = _find_nearest_codewords(points, codebook)
        sums = np.zeros_like(codebook)
        sizes = np.bincount(assignments, minlength=num_clusters)
        np.add.at(sums, assignments, points)
        codebook[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return codebook


def _find_dense_cluster_centres(sample: np.ndarray, angle: float) -> np.ndarray:
    """Return the centres of balls of radius `angle / 2` that contain many sample rows."""
    sample_f32 = sample.astype(np.float32)
    seed_chunks = split_into_chunks(sample_f32[:_DENSE_CLUSTER_SEEDS], len(sample))
    neighbour_counts = np.concatenate(
        [(chunk @ sample_f32.T >= math.cos(angle)).sum(axis=1) for chunk in seed_chunks]
    )
    centres = []
    unassigned = np.ones(len(sample), bool)
    for seed in np.argsort(-neighbour_counts, kind="stable")[
        : (neighbour_counts >= _DENSE_CLUSTER_MIN_ROWS).sum()
    ]:
        if unassigned[seed]:
            is_neighbour = unassigned & (
                sample @ sample[seed] >= math.cos(angle) - _MARGIN
            )
            centre = normalize_rows(sample[is_neighbour].sum(axis=0, keepdims=True))[0]
            is_member = unassigned & (sample @ centre >= math.cos(angle / 2))
            if is_member.sum() >= _DENSE_CLUSTER_MIN_ROWS:
                centres.append(centre)
                unassigned &= ~is_member
    return np.array(centres).reshape(-1, sample.shape[1])


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the dense cluster centres (`crowds`), and the angular threshold for linking."""

    codebooks: tuple[np.ndarray, np.ndarray]
    crowds: np.ndarray
    angle: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_cells: float, threshold: float
    ) -> "MultiIndex":
        """Fit an index of about `num_cells` cells to a randomly ordered sample of unit vectors."""
        num_codewords = max(
            1, min(round(math.sqrt(num_cells)), len(sample) // 8, _MAX_CODEWORDS)
        )
        codebooks = tuple(
            _k_means(half, num_codewords) for half in np.array_split(sample, 2, axis=1)
        )
        angle = math.acos(threshold)
        return cls(codebooks, _find_dense_cluster_centres(sample, angle), angle)

    @property
    def codewords(self) -> int:
        return len(self.codebooks[0])

    @property
    def grid_cells(self) -> int:
        return self.codewords**2

    def crowd_cells(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two vector-by-cluster masks: inside the cluster, and close enough to link to it."""
        cosines = unit_vectors @ self.crowds.T
        is_member = cosines >= math.cos(self.angle / 2) + _MARGIN
        return is_member, cosines >= math.cos(1.5 * self.angle) - _MARGIN

    def nearest_cells(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's grid cells, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited cell of
        an already visited grid row, or the first cell of the next row.
        """
        half_distances = map(
            _codeword_distances, np.array_split(unit_vectors, 2, axis=1), self.codebooks
        )
        (rows, row_distances), (columns, column_distances) = (
            (np.argsort(distances, kind="stable"), np.sort(distances))
            for distances in half_distances
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        vector_idx = np.arange(len(unit_vectors))
        next_column = np.zeros_like(rows)
        frontier = row_distances + column_distances[:, :1]
        num_visited_rows = 0
        for _ in range(self.grid_cells):
            row = frontier[:, : num_visited_rows + 1].argmin(axis=1)
            column = next_column[vector_idx, row]
            yield rows[vector_idx, row] * self.codewords + columns[vector_idx, column]
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, column + 1]
            )
            num_visited_rows = max(num_visited_rows, row.max(initial=0) + 1)

    def probes_for(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> int:
        """Return how many cells to probe for a `recall` fraction of queries to find their neighbour."""
        target_cells = next(self.nearest_cells(neighbours))
        hits = 0
        for num_probes, cells in enumerate(self.nearest_cells(queries), 1):
            hits += (cells == target_cells).sum()
            if hits >= recall * len(queries):
                break
        return num_probes

    def farthest_neighbours(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a synthetic neighbour for each vector, at the threshold angle in a random direction."""
        noise = np.random.default_rng(0).standard_normal(unit_vectors.shape)
        orthogonal = normalize_rows(
            noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
        )
        return math.cos(self.angle) * unit_vectors + math.sin(self.angle) * orthogonal
