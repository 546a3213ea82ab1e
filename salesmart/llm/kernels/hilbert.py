"""Map vectors to keys on shifted Hilbert curves using random projections."""

from dataclasses import dataclass

import numpy as np

_AXES, _BITS = 8, 7
# One indicator row per subset of axes, starting with the empty set.
_AXIS_SETS = np.arange(2**_AXES)[:, None] >> np.arange(_AXES) & 1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell using Skilling's transform (2004).

    The first axis of `cells` holds the coordinates: `bits` bits each, at most 63 bits in total.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    gray = np.zeros(axes.shape[1:], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, rescaling first to avoid overflow or underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1)


@dataclass(frozen=True)
class Curves:
    """Hilbert curves, each with its own low-dimensional projection and grid shift.

    Neighbors separated by a cell boundary on one curve therefore remain close on another.
    """

    center: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        unit_vectors = (
            normalize_vectors(sample) if len(sample) else np.zeros((1, dimension))
        )
        gaussian = rng.standard_normal(
            (max(dimension, num_curves * _AXES), num_curves * _AXES)
        )
        projections = np.linalg.qr(gaussian).Q[:dimension]
        std = (unit_vectors @ projections).std(axis=0).clip(1e-6)
        shifts = rng.uniform(-0.25, 0.25, num_curves * _AXES)
        return cls(unit_vectors.mean(axis=0), projections / std, shifts)

    @property
    def dimension(self) -> int:
        return len(self.center)

    def keys(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return keys of shape (vectors, curves, probes), based only on vector direction.

        Probe 0 is the vector's own key. The others are the keys of its reflections across the
        grid's midplanes, nearest first. The curve preserves locality worst at those planes, so
        the reflections find neighbors whose keys are far from the vector's own.
        """
        coordinates = (
            normalize_vectors(vectors) - self.center
        ) @ self.projections + self.shifts
        points = coordinates.reshape(len(vectors), -1, 1, _AXES)
        if probes > 1:
            distances = np.abs(points[:, :, 0]) @ _AXIS_SETS.T
            nearest = np.argsort(distances, kind="stable")[:, :, :probes]
            points = points * (1 - 2 * _AXIS_SETS[nearest])
        # Approximate the normal CDF with tanh so that cells are roughly equally populated.
        cells = ((np.tanh(0.85 * points) + 1) * 2 ** (_BITS - 1)).clip(0, 2**_BITS - 1)
        return hilbert_keys(np.ascontiguousarray(np.moveaxis(cells, -1, 0)), _BITS)
