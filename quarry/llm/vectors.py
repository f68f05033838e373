"""Integer vectors in tables and as NumPy matrices, and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def quantized(vector: str, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null where the vector is null or has a component
    that is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, whole)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of 64-bit integers, short vectors filled up with zeros."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _largest(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, exact wherever they fit 64 bits.

    Floating-point multiplication is exact and much faster while no sum can reach 2**53.
    """
    if _largest(a) * _largest(b) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T
