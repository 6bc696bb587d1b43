"""Conversions between Arrow arrays of equal-length lists and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), len(list_array[0]))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
