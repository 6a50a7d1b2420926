"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates.

    Consecutive indices correspond to adjacent points.
    """
    axes = points.T.astype(np.int64)
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for bit_mask in bit_masks[:-1]:
        for axis in axes:
            is_bit_set = (axis & bit_mask) > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (bit_mask - 1))
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, bit_mask - 1, swap_mask)

    keys = np.zeros(len(points), np.int64)
    for bit_mask in bit_masks:
        for axis in axes:
            # The interleaved bits form a Gray code: XOR each with the previous decoded bit.
            keys = keys << 1 | (keys & 1) ^ ((axis & bit_mask) > 0)
    return keys
