"""Helpers for feature vectors stored as fixed-length ``array<double>`` columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallario.functions.sqltext import literal

FEATURES = "features"


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def linear_predictor(coefficients: Sequence[float], intercept: float) -> Column:
    """Compute ``intercept + dot(coefficients, features)`` in the JVM."""
    terms = [
        literal(intercept),
        *(f"{literal(coef)} * {FEATURES}[{i}]" for i, coef in enumerate(coefficients)),
    ]
    return F.expr(" + ".join(terms))


def map_matrix(func: Callable[[np.ndarray], np.ndarray], return_type: str) -> Column:
    """Apply a NumPy function to batches of feature vectors. It must return one scalar or vector per row."""

    @F.arrow_udf(return_type)
    def mapped(vectors: pa.Array) -> pa.Array:
        result = func(vectors_to_matrix(vectors))
        return pa.array(result) if result.ndim == 1 else matrix_to_vectors(result)

    return mapped(FEATURES)
