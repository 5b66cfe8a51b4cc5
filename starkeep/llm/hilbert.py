"""Map vectors to indices along shifted Hilbert curves."""

from __future__ import annotations

import numpy as np

from starkeep.llm.vectors import l2_normalize

AXES = 12
BITS = 5
# Maximum grid shift for each curve, as a fraction of the data range on each axis.
_MAX_SHIFT = 0.5


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index for each row of grid coordinates.

    Based on Skilling, "Programming the Hilbert curve", 2004. The number of axes times `bits` must
    be less than 64.
    """
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the Hilbert index.
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class HilbertCurves:
    """A set of Hilbert curves, each with its own random projection and shift.

    The mean and standard deviation of the projections are estimated from a sample of vectors.
    """

    def __init__(self, sample: np.ndarray, num_curves: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        bases = np.linalg.qr(
            rng.normal(size=(num_curves, max(dimensions, AXES), AXES))
        ).Q
        self.projection = np.hstack(bases[:, :dimensions])
        self.shift = rng.uniform(0, _MAX_SHIFT, num_curves * AXES)
        projected = l2_normalize(sample) @ self.projection
        self.centre = projected.mean(axis=0)
        self.spread = projected.std(axis=0) + 1e-9

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each L2-normalized vector on each curve."""
        z_scores = (l2_normalize(vectors) @ self.projection - self.centre) / self.spread
        # Approximate the normal CDF to distribute values evenly across the cells of each axis.
        cdf_values = (1 + np.tanh(0.85 * z_scores)) / 2
        coords = np.floor((cdf_values + self.shift) / (1 + _MAX_SHIFT) * 2**BITS)
        return hilbert_keys(coords.reshape(-1, AXES), BITS).reshape(len(vectors), -1)
