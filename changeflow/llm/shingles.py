"""Word shingle sets, their MinHash signatures, and their exact intersection sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    split_into_batches,
    parent_indices,
    concat_ranges,
    run_bounds,
    mix64,
    segment_sums,
)
from changeflow.llm.words import Words, ngram_hashes

_COLUMNS_PER_BATCH = 4096


class ShingleSets:
    """The distinct ``width``-word shingles of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words has a single shingle containing all of them. A null
    text or a text without words has no shingles.

    Attributes:
        values: The 64-bit shingle hashes of all sets, concatenated.
        bounds: The offsets that delimit each set in ``values``.
        sizes: The size of each set.
    """

    def __init__(self, texts: pa.Array, width: int):
        batch_results = [
            _distinct_shingles(batch, width) for batch in split_into_batches(texts)
        ]
        self.values, self.sizes = map(np.concatenate, zip(*batch_results))
        self.bounds = sizes_to_bounds(self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint of two 64-bit integers per set, for detecting identical sets."""
        hash_arrays = [self.values, mix64(self.values)]
        return np.stack(
            [segment_sums(hashes, self.bounds, np.uint64) for hashes in hash_arrays],
            axis=1,
        )

    def min_hashes(self, n_permutations: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature of length ``n_permutations``, or zeros if empty."""
        random_values = mix64(
            np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(seed)
        )
        hashes = self.values.astype(np.uint32)
        permuted = np.empty_like(hashes)
        nonempty_indices = np.flatnonzero(self.sizes)
        signatures = np.zeros((len(self.sizes), n_permutations), np.uint32)
        for i, multiplier in enumerate(random_values.astype(np.uint32) | 1):
            np.multiply(hashes, multiplier, out=permuted)
            signatures[nonempty_indices, i] = np.minimum.reduceat(
                permuted, self.bounds[nonempty_indices]
            )
        return signatures

    def overlaps(self) -> np.ndarray:
        """Return the intersection size of every pair of different sets, as a square matrix."""
        order = np.argsort(self.values)
        frequencies = np.diff(run_bounds(self.values[order]))
        is_shared = frequencies > 1
        set_indices = parent_indices(self.bounds)[order][
            np.repeat(is_shared, frequencies)
        ]
        shingle_bounds = sizes_to_bounds(frequencies[is_shared])
        intersection_sizes = np.zeros((len(self.sizes), len(self.sizes)), np.int64)
        for batch_start in range(0, len(shingle_bounds) - 1, _COLUMNS_PER_BATCH):
            bounds = shingle_bounds[batch_start : batch_start + _COLUMNS_PER_BATCH + 1]
            incidence_matrix = np.zeros((len(self.sizes), len(bounds) - 1), np.float32)
            incidence_matrix[
                set_indices[bounds[0] : bounds[-1]], parent_indices(bounds)
            ] = 1
            intersection_sizes += (incidence_matrix @ incidence_matrix.T).astype(
                np.int64
            )
        return intersection_sizes


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    # Zero-pad short texts so that they produce exactly one shingle.
    padded_bounds = sizes_to_bounds(np.maximum(words.counts, width))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes
    counts = np.where(words.counts > 0, np.diff(padded_bounds) - width + 1, 0)
    hashes = ngram_hashes(padded, width)[concat_ranges(padded_bounds[:-1], counts)]
    bounds = sizes_to_bounds(counts)
    for text_shingles in np.split(hashes, bounds[1:-1]):
        text_shingles.sort()
    unique_indices = run_bounds(hashes, parent_indices(bounds))[:-1]
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, bounds))
