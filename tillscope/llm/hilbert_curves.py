"""Hilbert curves over shifted grids of projected vectors. Vectors with similar directions tend to get nearby keys."""

from dataclasses import dataclass

import numpy as np

# Grid axes and bits per axis, chosen so that keys fit in a signed 64-bit integer.
GRID_AXES, AXIS_BITS = 15, 4

# Maximum grid shift, as a fraction of the axis range.
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (Skilling, 2004). ``cells`` has one row per axis."""
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = ((axis >> level) & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the Gray code of the key.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with its own random orthogonal projection and random shift."""

    projections: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int = 0) -> "Curves":
        """Fit the grids to a sample of non-zero vectors so that it is evenly distributed along each axis."""
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        bases = np.linalg.qr(
            rng.normal(size=(n_curves, max(dimension, GRID_AXES), GRID_AXES))
        )[0][:, :dimension]
        projections = bases.transpose(1, 2, 0).reshape(dimension, -1)
        projected = _normalize_vectors(sample) @ projections
        shifts = rng.uniform(0, _MAX_SHIFT, projections.shape[1])
        return cls(
            projections, projected.mean(axis=0), projected.std(axis=0) + 1e-9, shifts
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each vector on each curve, with one row per curve."""
        standardised = (
            _normalize_vectors(vectors) @ self.projections - self.centres
        ) / self.spreads
        # Approximate the normal CDF, which also keeps outliers inside the grid.
        cdf_values = 0.5 + 0.5 * np.tanh(0.85 * standardised)
        cells = ((cdf_values + self.shifts) / (1 + _MAX_SHIFT) * 2**AXIS_BITS).astype(
            np.uint8
        )
        return hilbert_keys(cells.T.reshape(GRID_AXES, -1, len(vectors)), AXIS_BITS)
