"""Conversions between the Arrow batches that a task receives and NumPy matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# A multiple of every common BLAS tile width, and small enough for the processor's cache.
TILE_ROWS = 768


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """A read-only matrix with a row per vector and NaN for null elements. The vectors must be equally long."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def to_list_array(
    matrix: np.ndarray, missing: np.ndarray | None = None
) -> pa.ListArray:
    """One list per matrix row; the lists of the `missing` rows hold nulls."""
    count, width = matrix.shape
    values = pa.array(
        matrix.ravel(), mask=None if missing is None else np.repeat(missing, width)
    )
    return pa.ListArray.from_arrays(
        np.arange(count + 1, dtype=np.int32) * width, values
    )


def to_matrix_with_invalid_mask(
    vectors: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A row per vector, and which vectors lack `width` finite elements. The rows of those are zero."""
    fitting = vectors.value_lengths().to_numpy(zero_copy_only=False) == width
    matrix = np.full((len(vectors), width), np.nan)
    matrix[fitting] = to_matrix(
        vectors if fitting.all() else vectors.filter(fitting)
    ).reshape(-1, width)
    incomplete = ~np.isfinite(matrix).all(axis=1)
    matrix[incomplete] = 0.0
    return matrix, incomplete


def apply_tiled(
    compute: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Apply `compute` to transposed, equally sized tiles of `matrix`, and return one result row per input row.

    BLAS rounds the ragged edge of a matrix differently from its body. Full tiles have no such edge, so equal rows
    get equal results wherever they lie in a batch.
    """
    count = len(matrix)
    padded = np.zeros((matrix.shape[1], (count // TILE_ROWS + 1) * TILE_ROWS))
    padded[:, :count] = matrix.T
    tiles = [
        compute(padded[:, start : start + TILE_ROWS])
        for start in range(0, padded.shape[1], TILE_ROWS)
    ]
    return np.hstack(tiles).T[:count]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """The sums of squares along the last axis."""
    return np.einsum("...k,...k->...", vectors, vectors)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities that belong to log odds, without overflow."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, 709.0)))
