"""Validation and conversion helpers for vector columns."""

import numpy as np
import pyarrow as pa

from gridframe.llm.arrays import flatten_lists


def is_finite(column: str, bound: float = np.inf) -> str:
    """Return a SQL predicate for a non-empty vector whose elements are all finite and below ``bound`` in magnitude."""
    return f"size({column}) > 0 AND forall({column}, x -> x IS NOT NULL AND abs(x) < double('{bound}'))"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
