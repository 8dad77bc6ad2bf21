"""Vectorized conversion of vector columns between Arrow and NumPy within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix, one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def solve_ridge(equations: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve a batch of ridge-regularized normal equations, given as augmented matrices [A | b]."""
    gram = equations[:, :, :-1] + penalties[:, None, None] * np.eye(equations.shape[1])
    return np.linalg.solve(gram, equations[:, :, -1:])[:, :, 0]
