"""Embedding vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has neither missing nor infinite nor undefined components."""
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(good, F.lit(False))


def scaled(vector: Column, scale: int, most: int) -> Column:
    """``floor(scale * x)`` for each component, where anything beyond ``most`` counts as ``most``."""
    inside = lambda x: F.greatest(F.lit(float(-most)), F.least(F.lit(float(most)), x.cast("double") * scale))
    return F.transform(vector, lambda x: F.floor(inside(x)).cast("int"))


def matrix(lists: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """One row for each list of integers; shorter ones end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    width = max(width or 0, int(sizes.max(initial=0)))
    out = np.zeros((len(lists), width), np.int32)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out
