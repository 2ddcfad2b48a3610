"""Helpers for vector columns and their conversion to NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    ).eqNullSafe(True)


def quantise(vector: Column, scale: int) -> Column:
    """Quantise a finite vector to integers by multiplying each component by ``scale`` and rounding down."""
    return transform(vector, lambda value: floor(value.cast("double") * scale))


def as_matrix(vectors: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """Stack vectors of at most ``width`` components as matrix rows, zero-padding short and null vectors."""
    matrix = np.zeros((len(vectors), width), dtype)
    value_mask = (
        np.arange(width) < vectors.value_lengths().fill_null(0).to_numpy()[:, None]
    )
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix
