"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows (id, vector) that can be compared, and their number of dimensions.

    Left out are rows without ``vec_id`` and vectors that are null, zero, hold null
    or non-finite components, or have another length than most.
    """
    values = F.col("embedding").cast("array<float>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), values.alias("vector")).where("id is not null")
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = lengths["n"] if lengths else 1
    return rows.where(F.size("vector") == dimensions), dimensions


def matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """An Arrow column of equally long lists as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows at length one."""
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
