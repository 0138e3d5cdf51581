"""Columns of vectors: which of them can be compared, and their values as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(vector: str) -> Column:
    """Whether a vector is there, not empty, and holds finite numbers only; never null."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The lists as rows of doubles, filled up with zeros to the longest of them or to ``width``."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    if not len(lists):
        return np.zeros((0, width))
    sizes = np.diff(lists.offsets.to_numpy())
    width = max(width, int(sizes.max()))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out
