"""Clusters of embeddings around centroids, with exact integer arithmetic.

The distances of every vector to a few fixed pivots are stored once.  By the triangle
inequality, a vector and a centroid are at least as far apart as their distances to any
pivot differ.  Each round reads those bounds for all centroids, computes the exact
distance to the most promising one, and then only to centroids whose bound is not above
it.  Tasks return sums per cluster, so no vector moves between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rainmill.llm.components import stored_once
from rainmill.llm.rows import stored
from rainmill.llm.vectors import as_lists, as_matrix, integer_vectors, summed_arrays

CLUSTERS, ROUNDS, DIMENSIONS, PIVOTS = 40, 5, 64, 12


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``x`` to ``y``, a row or as many rows."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each row of ``x`` (rows) to each pivot (columns)."""
    return np.sqrt(np.stack([squared_distances(x, p) for p in pivots], axis=1).astype(float))


def spread_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points, each far from those chosen before it."""
    chosen, total = [0], np.zeros(len(points))
    while len(chosen) < min(count, len(points)):
        total += pivot_distances(points, points[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return points[chosen]


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of ``x`` and the squared distance to it; of
    equally near ones the first."""
    of_centroids = pivot_distances(centroids, pivots)
    bounds = np.zeros((len(x), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - of_centroids[None, :, p]), out=bounds)
    # The square roots are rounded; the slack keeps a bound from exceeding the distance.
    bounds -= 1e-14 * (to_pivots.max(initial=0) + of_centroids.max(initial=0))
    cluster = bounds.argmin(axis=1)
    distance = squared_distances(x, centroids[cluster])
    for c in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, c] <= np.sqrt(distance) * (1 + 1e-14)) & (cluster != c))
        exact = squared_distances(x[rows], centroids[c])
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (c < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = c, exact[better]
    return cluster, distance


def _with_pivots(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            to_pivots = pivot_distances(as_matrix(batch["x"], np.int64), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["x"], as_lists(to_pivots, pa.float64())],
                names=["id", "x", "to_pivots"])


def _cluster_sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray,
                  pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per cluster the number of vectors, followed by the sum of each component."""
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for batch in batches:
        if len(batch):
            x = as_matrix(batch["x"], np.int64)
            cluster, _ = nearest(x, as_matrix(batch["to_pivots"], float), centroids, pivots)
            np.add.at(sums, cluster, np.hstack([np.ones((len(x), 1), np.int64), x]))
    held = np.flatnonzero(sums[:, 0])
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), as_lists(sums[held], pa.int64())],
                                     names=["cluster", "sums"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray,
              pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            cluster, distance = nearest(as_matrix(batch["x"], np.int64),
                                        as_matrix(batch["to_pivots"], float), centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                names=["id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, pivots: int = PIVOTS, seed: str = "2",
                    id_col: str = "vec_id", vector_col: str = "embedding",
                    ) -> tuple[DataFrame, list[list[int]]]:
    """Cluster vectors around centroids that move ``rounds`` times.

    Components are scaled by 256 and rounded down.  The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<id>``.  A round assigns every vector to its
    nearest centroid (ties: the lower number) and moves each centroid to the mean of its
    vectors, rounded down; a centroid without vectors stays.

    Returns (``id_col``, cluster, distance) per vector, with the squared distance to its
    final centroid, and the final centroids.  Left out are vectors that are null, do not
    have ``dimensions`` components, or hold null, non-finite or very large ones
    (``vectors.LARGEST``).  Repeated rows count as often as they occur; a row without an
    id is clustered, but does not start a centroid.  With fewer vectors than ``clusters``
    there are fewer centroids, and an empty table gives an empty result.
    """
    vector = vectors[vector_col]
    usable = integer_vectors(vectors.where(F.size(vector) == dimensions), [id_col], vector_col) \
        .withColumnRenamed(id_col, "id")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.where("id IS NOT NULL").orderBy(order, "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, dimensions)
    fixed = spread_pivots(centroids, pivots) if len(centroids) else centroids
    id_type = usable.schema["id"].dataType.simpleString()
    if not len(centroids):
        return vectors.sparkSession.createDataFrame(
            [], f"`{id_col}` {id_type}, cluster int, distance long"), []

    table = stored_once(usable.mapInArrow(
        partial(_with_pivots, pivots=fixed),
        f"id {id_type}, x array<int>, to_pivots array<double>"), "pivot-table")
    for _ in range(rounds):
        parts = table.mapInArrow(partial(_cluster_sums, centroids=centroids, pivots=fixed),
                                 "cluster int, sums array<long>")
        centroids = centroids.copy()
        for cluster, (count, *sums) in summed_arrays(parts, "cluster", "sums").items():
            centroids[cluster] = [s // count for s in sums]
    assigned = table.mapInArrow(partial(_assigned, centroids=centroids, pivots=fixed),
                                f"id {id_type}, cluster int, distance long")
    return assigned.withColumnRenamed("id", id_col), centroids.tolist()


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every stored embedding, with the inertia of the cluster and of all, and
    a digest of the cluster's centroid."""
    assigned, centroids = cluster_vectors(stored(spark, base_dir, "embeddings"))
    assigned = stored_once(assigned, "clusters")
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    # One row per centroid, so its size does not depend on the data.
    facts = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()),
          hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
