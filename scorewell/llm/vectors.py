"""Arrays of numbers in Arrow batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_width(rows: DataFrame, column: str) -> int:
    """Entries of the longest vector, 0 if there is none."""
    return max(0, rows.agg(F.max(F.size(rows[column]))).first()[0] or 0)


def finite_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are neither null nor hold a null or non-finite entry, and these as rows of a matrix.

    Shorter vectors than ``width`` end in zeros.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    usable = np.isfinite(matrix).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return usable, matrix[usable]
