"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated
by three rounds of sign flips and a fast Hadamard transform. Each table concatenates several such
hashes, and the last one uses only as many axes as the remaining bits can encode.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform per column. Column length must be a power of two."""
    size, num_columns = columns.shape
    for level in range(size.bit_length() - 1):
        upper, lower = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(size, num_columns) / size**0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH of ``dimension``-d vectors into ``tables`` independent tables of 2 ** ``bits`` buckets."""

    dimension: int
    bits: int
    tables: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the bucket ids to probe, indexed by (vector, table, probe).

        A vector's own bucket comes first, followed by those most likely to contain its neighbours.
        Bucket ids are unique across tables.
        """
        unit_vectors = vectors[:, : self.dimension] / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
        return np.stack(
            [self._probe(unit_vectors, table, probes) for table in range(self.tables)],
            axis=1,
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        buckets = np.full((len(unit_vectors), 1), table)
        costs = np.zeros((len(unit_vectors), 1))
        row_idx = np.arange(len(unit_vectors))[:, None]
        for cosines in self._nearness_to_axes(unit_vectors, table):
            axis_costs = (cosines.max(axis=1, keepdims=True) - cosines) ** 2
            axes = (
                axis_costs.argmin(axis=1)[:, None]
                if probes == 1
                else axis_costs.argsort(kind="stable")
            )
            # Prune: i * j - 1 combinations outrank the i-th best prefix with the j-th best axis.
            min_ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(axes.shape[1]) + 1
            )
            prefix_idx, axis_idx = np.nonzero(min_ranks <= probes)
            costs = costs[:, prefix_idx] + axis_costs[row_idx, axes[:, axis_idx]]
            buckets = buckets[:, prefix_idx] * cosines.shape[1] + axes[:, axis_idx]
            best_idx = costs.argsort(kind="stable")[:, :probes]
            buckets = buckets[row_idx, best_idx]
            costs = costs[row_idx, best_idx]
        return buckets

    def _nearness_to_axes(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield the cosines between rotated vectors and signed axes for each hash in a table."""
        padded_dim = 1 << (self.dimension - 1).bit_length()
        rng = np.random.default_rng([self.seed, table])
        for remaining_bits in range(self.bits, 0, -padded_dim.bit_length()):
            rotated = np.pad(unit_vectors.T, ((0, padded_dim - self.dimension), (0, 0)))
            for signs in rng.choice([-1.0, 1.0], (3, padded_dim, 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 2 ** (remaining_bits - 1)].T
            yield np.hstack([projections, -projections])
