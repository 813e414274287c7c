"""Vectorized word tokenization and hashing, without creating per-word Python objects."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from changeflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    flatten_bytes,
    concat_ranges,
    mix64,
    segment_sums,
)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The whitespace-delimited words in a batch of texts. A null text has no words.

    Attributes:
        data: Concatenated UTF-8 bytes of all texts.
        text_bounds: Offsets of the text boundaries in ``data``.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        bounds: Word index boundaries of each text.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = flatten_bytes(texts)
        is_word_byte = ~is_whitespace(self.data)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self.ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) // 8
        offsets = 8 * concat_ranges(np.zeros_like(lengths), chunk_counts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = sliding_view[np.repeat(self.starts, chunk_counts) + offsets]
        chunk_bounds = sizes_to_bounds(chunk_counts)
        # The last chunk can extend past the end of the word, so shift out the extra bytes.
        chunks[chunk_bounds[1:] - 1] <<= (8 * (-lengths % 8)).view(np.uint64)
        chunk_hashes = mix64(mix64(chunks) + offsets.view(np.uint64))
        return mix64(
            segment_sums(chunk_hashes, chunk_bounds, np.uint64)
            + lengths.view(np.uint64)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``width``-word n-gram within each text."""
        start_indices = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return start_indices, ngram_hashes(self.hashes, width)[start_indices]


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into one n-gram hash."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)
