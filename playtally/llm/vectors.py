"""NumPy conversion, normalization and cosine similarity for Arrow list vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowVectors = pa.Array | pa.ChunkedArray


def _to_scaled_matrix(vectors: ArrowVectors) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled exactly to avoid overflow when squared."""
    rows = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(float)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def normalize_vectors(
    vectors: ArrowVectors, dimensions: int | None = None
) -> np.ndarray:
    """L2-normalize non-zero vectors, then zero-pad or truncate them to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    normalized = np.zeros((len(vectors), dimensions or lengths.max()), np.float32)
    for length in np.unique(lengths):
        rows = _to_scaled_matrix(vectors.filter(lengths == length))
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        normalized[lengths == length, :length] = rows[:, : normalized.shape[1]]
    return normalized


def cosine_similarities(left: ArrowVectors, right: ArrowVectors) -> np.ndarray:
    """Return the pairwise cosine similarity matrix of `left` and `right` in double precision."""
    left = _to_scaled_matrix(left)
    right = _to_scaled_matrix(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )
