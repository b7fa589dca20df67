"""Whitening of embeddings: their principal components, scaled to unit variance.

Tasks sum products of centred vectors, which gives the covariance exactly.  Its
eigenvectors are found in single precision, which is fast and stable, and then corrected
by the iteration of Ogita and Aishima: a few matrix products in extended precision
double the number of right digits each time.  The iteration cannot tell apart the
eigenvectors of eigenvalues that are nearly equal; each such cluster is solved as a small
problem of its own within the space that its vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rainmill.llm.components import stored_once
from rainmill.llm.rows import stored
from rainmill.llm.vectors import as_lists, as_matrix, integer_vectors, summed_arrays

COMPONENTS = 4
#: Type of the corrections: 64 significant bits where the hardware has them.
FINE = np.longdouble


def products(x: np.ndarray) -> np.ndarray:
    """The sum over rows of each product of two components, exactly, as whole numbers."""
    if len(x) * float(np.abs(x).max(initial=0)) ** 2 < 1 << 53:
        x = x.astype(float)  # exact too, and much faster
    return (x.T @ x).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors, followed by the sum of each component."""
    for batch in batches:
        if len(batch):
            x = as_matrix(batch["x"], np.int64)
            sums = np.concatenate([[len(x)], x.sum(axis=0)])[None]
            yield pa.RecordBatch.from_arrays([pa.array([0]), as_lists(sums, pa.int64())],
                                             names=["row", "sums"])


def _centred_products(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            sums = products(as_matrix(batch["x"], np.int64) - centre)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(sums))), as_lists(sums, pa.int64())], names=["row", "sums"])


def covariance(products: list[list[int]], sums: list[int], centre: list[int], n: int) -> np.ndarray:
    """Covariance of n vectors from the summed products of their distances to ``centre``,
    a whole-numbered point near the mean, rounded only once."""
    rest = [s - n * c for s, c in zip(sums, centre)]
    exact = [[Fraction(n * p - a * b, n * n) for p, b in zip(row, rest)]
             for row, a in zip(products, rest)]
    high = np.array([[float(v) for v in row] for row in exact])
    low = np.array([[float(v - Fraction(h)) for v, h in zip(row, hs)]
                    for row, hs in zip(exact, high.tolist())])
    return high.astype(FINE) + low.astype(FINE)


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Starts from single precision.  Each round takes S = X'AX and R = I - X'X and adds the
    correction that they imply to X.  Where two eigenvalues are closer than the present
    error, the correction only makes their vectors orthogonal; the vectors of such a
    cluster are then turned by the eigenvectors of A within their span, less the
    cluster's mean eigenvalue, so that the small differences count in full.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix.astype(FINE) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(FINE)
    eye, before = np.eye(len(a), dtype=FINE), np.inf
    for _ in range(rounds):
        r = eye - x.T @ x
        s = x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2  # differences by rounding would grow below
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(np.diag(s))
        error = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        change = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ change
        # Neighbours in order of their eigenvalues that are too close form a cluster.
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        bounds = np.flatnonzero(np.append(-np.diff(values) > error, True)) + 1
        for start, end in zip(np.append(0, bounds), bounds):
            if end - start > 1:
                span = x[:, start:end]
                inner = span.T @ (a @ span - values[start:end].mean() * span)
                size = np.abs(inner).max()
                if size:
                    turn = np.linalg.eigh((inner / size).astype(float))[1][:, ::-1]
                    x[:, start:end] = span @ turn.astype(FINE)
        moved = float(np.abs(change).max())
        if moved < 1e-17 or before <= moved < 1e-15:
            break
        before = moved
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def _projected(batches: Iterator[pa.RecordBatch], mean: np.ndarray, axes: np.ndarray,
               ) -> Iterator[pa.RecordBatch]:
    """Partial sums over the whitened vectors: 1 and each component, times the same."""
    for batch in batches:
        if len(batch):
            white = (as_matrix(batch["x"], float) - mean) @ axes
            white = np.hstack([np.ones((len(white), 1)), white])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(white.shape[1])), as_lists(white.T @ white, pa.float64())],
                names=["row", "sums"])


def _whitened(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, mean: np.ndarray,
              axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            x = as_matrix(batch["x"], np.int64)
            apart = n * x - sums  # wraps where the check below gives a null
            deviation = (apart * apart).sum(axis=1)
            fits = ((n * x.astype(float) - sums) ** 2).sum(axis=1) < 9.2e18
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(deviation, pa.int64(), mask=~fits),
                 as_lists((x - mean) @ axes, pa.float64())], names=["id", "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> tuple[DataFrame, dict]:
    """Project vectors on their first principal components, scaled to variance 1.

    Components are scaled by 256 and rounded down.  Mean and covariance are those of the
    distinct vectors, so copies carry no weight.  Returns (``id_col``, deviation,
    whitened) per row, and the facts of the fit: ``n`` distinct vectors, ``explained``
    (share of the variance per component) and ``identity_error`` (how far the measured
    covariance of the whitened distinct vectors departs from the identity at most).
    ``deviation`` is the squared distance of n times the vector to the sum of all, null
    if it does not fit a long.

    Left out are vectors that are null, empty or hold null, non-finite or very large
    components (``vectors.LARGEST``), and those whose length is not the most frequent one
    (ties: the longest).  Repeated rows and rows without an id stay.  Components without
    any variance are left out, so one distinct vector gives empty lists; an empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, [id_col], vector_col).withColumnRenamed(id_col, "id")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>"
    lengths = rows.groupBy(F.size("x").alias("length")).count() \
        .orderBy(F.desc("count"), F.desc("length")).first()
    if not lengths:
        empty = spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
        return empty, {"n": 0, "explained": [], "identity_error": None}
    rows = rows.where(F.size("x") == lengths["length"])
    distinct = stored_once(rows.select("x").distinct(), "distinct-vectors")

    parts = "row long, sums array<long>"
    n, *sums = summed_arrays(distinct.mapInArrow(_sums, parts), "row", "sums")[0]
    centre = [s // n for s in sums]
    by_row = summed_arrays(distinct.mapInArrow(
        partial(_centred_products, centre=np.array(centre)), parts), "row", "sums")
    matrix = covariance([by_row[i] for i in range(len(sums))], sums, centre, n)
    values, axes = refined_eigenvectors(matrix)
    held = int((values[:components] > values[0] * len(values) * 1e-15).sum())
    mean = np.array([float(Fraction(s, n)) for s in sums])
    axes = axes[:, :held] / np.sqrt(values[:held])

    measured = summed_arrays(distinct.mapInArrow(
        partial(_projected, mean=mean, axes=axes), "row long, sums array<double>"), "row", "sums")
    moments = np.array([measured[i] for i in range(held + 1)]) / n
    spread = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(held)
    facts = {"n": n, "explained": (values[:held] / float(np.trace(matrix))).tolist() if held else [],
             "identity_error": float(np.abs(spread).max()) if held else None}
    white = rows.mapInArrow(partial(_whitened, n=n, sums=np.array(sums), mean=mean, axes=axes), schema)
    return white.withColumnRenamed("id", id_col), facts


def whitened_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first whitened components of every stored embedding, one row each."""
    white, facts = whiten(stored(spark, base_dir, "embeddings"))
    explained = F.array(*map(F.lit, facts["explained"])).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(facts["n"]).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(facts["identity_error"]).cast("double").alias("identity_error"))
