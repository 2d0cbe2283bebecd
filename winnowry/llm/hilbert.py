"""Hilbert curve indexing. See Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the zero-based Hilbert index of each row of grid coordinates, which must be below ``2 ** bits``."""
    if coords.shape[1] * bits > 63:
        raise ValueError(
            "The number of dimensions times the bits of each must not exceed 63."
        )
    axes = list(coords.T.astype(np.int64, order="C"))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Undo the sub-cube rotation at this level: either reflect the first axis or swap with it.
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, so each index bit is their prefix XOR.
            index = index << 1 | (index ^ axis >> level) & 1
    return index
