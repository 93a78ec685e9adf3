"""Shared steps on columns of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components; false for null."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & whole, F.lit(False))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def pivots(rows: DataFrame, key: str, vector: str, count: int, width: int) -> np.ndarray:
    """``count`` vectors chosen by hash of their key: the same ones in every run."""
    found = rows.orderBy(F.xxhash64(F.lit(5), key), key).select(vector).limit(count).collect()
    return matrix(pd.Series([r[0] for r in found], dtype=object), width)
