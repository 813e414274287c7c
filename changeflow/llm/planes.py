"""Transpose integers into byte or bit planes, grouping similar bits for better compression."""

import numpy as np


def to_planes(values: np.ndarray, plane_bits: int = 8) -> np.ndarray:
    """Split unsigned ``values`` into one row per byte, or per bit if ``plane_bits`` is 1.

    The least significant plane comes first.
    """
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    if plane_bits == 8:
        return planes
    return np.stack(
        [np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)]
    )


def from_planes(
    planes: np.ndarray, count: int, dtype: np.dtype, plane_bits: int = 8
) -> np.ndarray:
    """Reconstruct ``count`` values from their planes. Missing high-order planes are zero-filled."""
    value_bytes = np.zeros((count, dtype.itemsize), np.uint8)
    for index, plane in enumerate(planes):
        if plane_bits == 8:
            value_bytes[:, index] = plane
        else:
            value_bytes[:, index // 8] |= np.unpackbits(plane, count=count) << (
                index % 8
            )
    return value_bytes.view(dtype).ravel()
