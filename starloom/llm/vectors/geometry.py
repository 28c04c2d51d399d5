"""In-memory clustering and dot products for the vectors within a single task."""

from __future__ import annotations

import numpy as np

_LLOYD_STEPS = 10
_PAIR_BATCH_SIZE = 2**11


def k_means(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fit up to ``k`` centres using Lloyd's algorithm, initialized from random points. Empty clusters are dropped."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:k]]
    for _ in range(_LLOYD_STEPS):
        membership = nearest_centre(points, centres) == np.arange(len(centres))[:, None]
        membership = membership[membership.any(axis=1)].astype(points.dtype)
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return centres


def centre_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return -0.5 times the squared distance from each point to each centre, up to a per-point constant."""
    return points @ centres.T - (centres**2).sum(axis=1) / 2


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return centre_scores(points, centres).argmax(axis=1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so squares cannot overflow. Preserves cosine similarity."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, summing in index order so that equal pairs tie exactly."""
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.cumsum(
            left[left_rows[batch]] * right[right_rows[batch]], axis=1
        )[:, -1]
    return products
