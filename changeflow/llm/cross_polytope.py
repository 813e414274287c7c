"""Cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance".

Each vector is randomly rotated and assigned to the nearest signed axis. Three rounds of random sign
flips and a fast Hadamard transform approximate the rotation in O(d log d) instead of O(d^2).
"""

import math
from functools import lru_cache

import numpy as np

_ROTATION_ROUNDS = 3
# Add another rotation per table only if the average bucket would still hold this many vectors.
_VECTORS_PER_BUCKET = 8
_VALUES_PER_BATCH = 1 << 18


def hadamard_transform(values: np.ndarray) -> None:
    """Apply an unnormalized Hadamard transform in place along the first axis.

    The array must be contiguous, and the length of its first axis must be a power of two.
    """
    stride = 1
    while stride < len(values):
        low, high = values.reshape(len(values) // (2 * stride), 2, -1).swapaxes(0, 1)
        difference = low - high
        low += high
        high[:] = difference
        stride *= 2


class CrossPolytopeHash:
    """Multi-table LSH functions for non-zero vectors of a fixed dimension.

    A bucket id encodes the nearest axes under two or more independent rotations. The number of
    rotations grows with ``size``, the number of vectors to hash, to keep bucket sizes bounded.
    """

    def __init__(self, dimension: int, tables: int, seed: int, size: int = 0):
        self.dimension = dimension
        self.tables = tables
        self._axes = 1 << (dimension - 1).bit_length()
        self._rotations = max(
            2, int(math.log(max(size, 1) / _VECTORS_PER_BUCKET, 2 * self._axes))
        )
        self.buckets = (2 * self._axes) ** self._rotations
        shape = (_ROTATION_ROUNDS, self._axes, 1, tables * self._rotations)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Bucket ids are unique across tables."""
        batch_size = max(1, _VALUES_PER_BATCH // self._signs[0].size)
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        nearest_axes = np.concatenate(
            [self._closeness(batch).argmax(axis=-1) for batch in batches]
        )
        buckets = np.arange(self.tables)
        for rotation in range(self._rotations):
            buckets = self._refined(buckets, nearest_axes[..., rotation])
        return buckets

    def probes(self, vector: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` buckets nearest to a vector in each table, best first."""
        buckets = np.arange(self.tables)[:, None]
        scores = np.zeros((self.tables, 1), np.float32)
        for projections in self._closeness(vector[None])[0].swapaxes(0, 1):
            bucket_ranks, axis_ranks = _candidate_rank_pairs(
                count, buckets.shape[1], 2 * self._axes
            )
            axes = np.argsort(-projections, kind="stable")[:, axis_ranks]
            totals = scores[:, bucket_ranks] + np.take_along_axis(
                projections, axes, axis=1
            )
            top_k = np.argsort(-totals, kind="stable")[:, :count]
            scores = np.take_along_axis(totals, top_k, axis=1)
            buckets = np.take_along_axis(
                self._refined(buckets[:, bucket_ranks], axes), top_k, axis=1
            )
        return buckets

    def _refined(self, buckets: np.ndarray, axes: np.ndarray) -> np.ndarray:
        return buckets * 2 * self._axes + axes

    def _closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return unit-vector projections, indexed by (vector, table, rotation, signed axis)."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        rotated = np.zeros(
            (self._axes, len(vectors), self._signs.shape[-1]), np.float32
        )
        rotated[: self.dimension] = unit_vectors.T[:, :, None]
        for signs in self._signs:
            rotated *= signs
            hadamard_transform(rotated)
        projections = np.moveaxis(np.concatenate([rotated, -rotated]), 0, -1)
        return projections.reshape(
            len(vectors), self.tables, self._rotations, 2 * self._axes
        )


@lru_cache(maxsize=16)
def _candidate_rank_pairs(
    count: int, buckets: int, axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (bucket rank, axis rank) pairs that can reach the top ``count``.

    The i-th best bucket paired with the j-th best axis is dominated by i * j - 1 other pairs, so
    most pairs can be pruned.
    """
    return np.nonzero(
        np.outer(np.arange(1, buckets + 1), np.arange(1, axes + 1)) <= count
    )
