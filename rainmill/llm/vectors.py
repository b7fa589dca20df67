"""Stored embeddings as numbers that tasks can compute with."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Scaled components stay within this bound, so that squared distances and products of a
#: batch of vectors are exact in 64 bits.
LARGEST = 1 << 23


def is_finite_vector(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components; false for a null one."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(
        F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def integer_vectors(vectors: DataFrame, keep: Sequence[str], vector_col: str,
                    scale: int = 256) -> DataFrame:
    """The columns in ``keep``, then ``x``: each component c as the integer floor(scale * c).

    Null and empty vectors, and those with null or non-finite components or one beyond
    ``LARGEST`` / scale, have no row.
    """
    vector = vectors[vector_col]
    fits = F.forall(vector, lambda c: F.abs(c.cast("double")) * scale < LARGEST)
    return vectors.where(is_finite_vector(vector) & fits & (F.size(vector) > 0)).select(
        *(vectors[c].alias(c) for c in keep),
        F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("int")).alias("x"))


def as_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(column), -1 if len(column) else 0)


def as_lists(matrix: np.ndarray, item: pa.DataType) -> pa.Array:
    """The rows of a matrix as Arrow lists."""
    offsets = np.arange(matrix.shape[0] + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), item))


def summed_arrays(parts: DataFrame, key: str, arrays: str) -> dict[int, list]:
    """Sum arrays position by position for every value of ``key``, and bring the sums here.

    For partial sums made by tasks; use it only where keys and lengths are bounded.
    Whole numbers are summed exactly, whatever their size.
    """
    kind = parts.schema[arrays].dataType.elementType.typeName()
    total = F.sum("v") if kind == "double" else F.sum(F.col("v").cast("decimal(38,0)"))
    rows = (parts.select(key, F.posexplode(arrays).alias("pos", "v")).groupBy(key, "pos")
            .agg(total.alias("v")).collect())
    sums: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: (r[key], r["pos"])):
        sums.setdefault(row[key], []).append(row["v"] if kind == "double" else int(row["v"]))
    return sums
