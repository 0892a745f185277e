"""Embedding columns as matrices of whole numbers, for exact arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trailspark.session import ship_with_tasks

ship_with_tasks(__name__)

#: Whole numbers below this are exact in a double, and so are their sums.
EXACT_BITS = 53
_LEAST, _MOST = -2.0 ** 63, np.nextafter(2.0 ** 63, 0)


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def whole_matrix(column: pa.Array, scale: int, width: int = 0) -> np.ndarray:
    """``floor(scale * x)`` of every entry, a row per vector, as doubles.

    Vectors shorter than the longest, or than ``width``, end in zeros. What
    64 bits cannot hold becomes the nearest number that they can."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(over="ignore"):
        values = np.clip(np.floor(values * scale), _LEAST, _MOST)
    width = max(width, int(sizes.max(initial=0)))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), places] = values
    return out


def as_integers(matrix: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python integers, which never overflow."""
    return np.frompyfunc(int, 1, 1)(matrix) if matrix.size else matrix.astype(object)
