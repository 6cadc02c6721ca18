"""Randomly projected and shifted Hilbert curves that order vectors while approximately preserving locality."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

AXES = 12
BITS_PER_AXIS = 5
MAX_SHIFT = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell. The first dimension of `cells` holds the coordinates.

    Uses Skilling's algorithm from "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.uint8)
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    bit = np.zeros(axes.shape[1:], np.uint8)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            bit ^= axis >> level & 1
            keys = keys << 1 | bit
    return keys


class HilbertCurves(NamedTuple):
    """A set of Hilbert orderings of unit vectors. `landmarks` holds the sorted keys of a sample, one row per curve."""

    centre: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    landmarks: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each vector on each curve, with shape (n_curves, n_vectors)."""
        coordinates = 0.5 + 0.5 * np.tanh(self.directions @ (vectors - self.centre).T)
        return hilbert_keys(
            (coordinates + self.shifts) / (1 + MAX_SHIFT) * 2**BITS_PER_AXIS,
            BITS_PER_AXIS,
        )

    def places(self, vectors: np.ndarray, jitter: np.ndarray) -> np.ndarray:
        """Estimate the quantile of each vector on each curve, with shape (n_vectors, n_curves).

        Keys with the same rank among the sampled keys are spread uniformly using `jitter` values in [0, 1), so
        equal-width quantile ranges hold about the same number of vectors, regardless of key skew.
        """
        quantiles = []
        for sample_keys, keys in zip(self.landmarks, self.keys(vectors)):
            lower, upper = (
                np.searchsorted(sample_keys, keys, side) for side in ("left", "right")
            )
            quantiles.append(
                (lower + jitter * (upper + 1 - lower)) / (len(sample_keys) + 1)
            )
        return np.column_stack(quantiles)


def fit_curves(sample: np.ndarray, n_curves: int, seed: int) -> HilbertCurves:
    """Fit curves to a `sample` of unit vectors. Their leading axes are orthogonal, so they miss different pairs."""
    rng = np.random.default_rng(seed)
    n_dims = sample.shape[1]
    n_directions = AXES * n_curves
    bases = [
        np.linalg.qr(rng.normal(size=(n_dims, min(n_dims, n_directions))))[0].T
        for _ in range(-(-n_directions // n_dims))
    ]
    directions = np.vstack(bases)[:n_directions]
    directions /= np.maximum((directions @ sample.T).std(axis=1, keepdims=True), 1e-9)
    shifts = rng.uniform(0, MAX_SHIFT, (AXES, n_curves, 1))
    curves = HilbertCurves(
        sample.mean(axis=0),
        directions.reshape(AXES, n_curves, n_dims),
        shifts,
        np.empty((n_curves, 0)),
    )
    return curves._replace(landmarks=np.sort(curves.keys(sample)))
