"""Vectors as whole numbers, so that scores and distances are exact everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
# Components below this leave room for distances of a few thousand dimensions in 64 bits.
LARGEST = 1 << 25


def fixed_point(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component, as longs.

    NULL for a missing vector and for one with a missing, infinite or NaN component.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a column as rows; shorter ones end in zeros."""
    offsets = column.offsets.to_numpy()
    sizes = np.diff(offsets)
    width = int(sizes.max(initial=0))
    values = column.flatten().to_numpy(zero_copy_only=False)
    if values.size and (values.max() > LARGEST or values.min() < -LARGEST):
        raise ValueError(f"vector components beyond {LARGEST} after scaling")
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
