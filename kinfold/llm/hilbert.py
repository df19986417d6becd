"""Hilbert curve sort keys for any number of dimensions (Skilling, 2004)."""

import numpy as np

MAX_BITS = 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return a byte key that sorts in Hilbert order for each row of grid coordinates below `2 ** bits`.

    Consecutive cells on the curve are adjacent in space, so a contiguous key range has a small bounding box.
    """
    axes = np.array(cells.T, np.uint16, order="C")
    bit_masks = [np.uint16(1 << bit) for bit in reversed(range(bits))]
    # From the most significant bit down, reflect and swap the lower bits to match their subcube's orientation.
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_reflected = (axis & mask) != 0
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_reflected, mask - 1, swap_bits)
            axis ^= swap_bits
    gray_code = np.concatenate([(axes & mask) != 0 for mask in bit_masks])
    return np.packbits(np.logical_xor.accumulate(gray_code).T, axis=1)
