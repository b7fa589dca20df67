"""Groups of nearly equal embeddings, found by counting collisions of projections.

Copies are merged first.  In a block of vectors with one label, all are projected on
random lines and sorted along each.  A window centred on a vector holds its close
neighbours on most lines and others on few, so only pairs that share enough windows are
compared.  Window width and count are set so that a pair at the limit of similarity is
missed less often than ``MISSED``.

Blocks come from splitting the vectors of a label at random planes; a vector within half
a window of a plane goes to both sides, so that close pairs stay together.  Where many
vectors are too close to be split, they are dealt into blocks that meet pairwise.  Blocks
return counts and the links that connect their groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, comb, erf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rainmill.llm.components import components, stored_once
from rainmill.llm.rows import stored
from rainmill.llm.vectors import as_lists, as_matrix, is_finite_vector, summed_arrays

COSINE = 0.98
LINES = 24
#: Vectors of one block; a meeting of two blocks holds twice as many.
BLOCK = 4096
MISSED = 1e-4
#: Half the width of a window, in standard deviations of what separates a pair at the
#: limit of similarity along a random line.
REACH = 1.5


def half_window(cosine: float) -> float:
    """Half the width of a window for unit vectors and lines of standard normal entries."""
    return REACH * sqrt(2 * (1 - cosine))


def least_collisions(lines: int = LINES, missed: float = MISSED) -> int:
    """The largest count that a pair at the limit of similarity falls short of with a
    probability of at most ``missed``."""
    hit, below = erf(REACH / sqrt(2)), 0.0
    for count in range(lines + 1):
        below += comb(lines, count) * hit ** count * (1 - hit) ** (lines - count)
        if below > missed:
            return count
    return lines


def split_share(cosine: float) -> float:
    """Share of the vectors that one side of a split holds, when they spread evenly."""
    return 0.5 + 0.5 * erf(half_window(cosine) / sqrt(2))


def random_lines(dimensions: int, lines: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, lines))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; none may be zero."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def colliding(units: np.ndarray, first: int, cosine: float) -> Iterator[tuple[int, np.ndarray]]:
    """For every row the later ones that share enough windows with it; if ``first`` is
    given, for each of so many first rows those of the others."""
    along = units @ random_lines(units.shape[1], LINES, 1)
    entries = np.arange(first, len(units))
    order = entries[np.argsort(along[first:], axis=0)]
    ranked = np.take_along_axis(along, order, axis=0)
    reach, enough = half_window(cosine), least_collisions()
    queries = along[:first or len(units)]
    begins = np.stack([np.searchsorted(ranked[:, t], queries[:, t] - reach) for t in range(LINES)], 1)
    ends = np.stack([np.searchsorted(ranked[:, t], queries[:, t] + reach, "right")
                     for t in range(LINES)], 1)
    lines = np.ascontiguousarray(order.T)
    for i in range(len(queries)):
        met = np.concatenate([lines[t, begins[i, t]:ends[i, t]] for t in range(LINES)])
        near = np.flatnonzero(np.bincount(met, minlength=len(units)) >= enough)
        yield i, near[near > i]


def _linker(cosine: float):
    """Links within a block, or between two blocks that meet.

    Per vector the rows that it is linked with, and a few links (to_id, to_key) that
    connect what is connected.  Two vectors can share several blocks; they are compared
    in the one on the lower side of every plane that has both on both sides.
    """
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("side")
        side = table["side"].to_numpy()
        first = int((side == 0).sum()) if table["i"][0] != table["j"][0] else 0
        units = unit_rows(as_matrix(table["vector"], float))
        copies, lower, cell = (table[c].to_numpy() for c in ("copies", "lower", "cell"))
        linked, group, links = np.zeros(len(units), np.int64), np.arange(len(units)), []
        for i, near in colliding(units, first, cosine):
            near = near[(lower[near] & lower[i] & cell[0]) == 0]
            near = near[units[near] @ units[i] >= cosine]
            linked[i] += copies[near].sum()
            linked[near] += copies[i]
            for j in near[group[near] != group[i]]:
                if group[j] != group[i]:
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
        counted = np.flatnonzero(linked)
        i, j = np.array(links, np.int64).reshape(-1, 2).T
        ids, keys = table["id"].to_numpy(), table["key"].to_numpy()
        none = pa.nulls(len(counted), pa.int64())
        return pa.table({
            "id": np.concatenate([ids[counted], ids[i]]), "key": np.concatenate([keys[counted], keys[i]]),
            "linked": np.concatenate([linked[counted], np.zeros(len(i), np.int64)]),
            "to_id": pa.chunked_array([none, pa.array(ids[j], pa.int64())]),
            "to_key": pa.chunked_array([none, pa.array(keys[j], pa.int64())])})
    return link


def _unit_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per length of vectors their number, followed by the sum of the unit vectors."""
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        for length in np.unique(lengths):
            units = unit_rows(as_matrix(batch["vector"].filter(pa.array(lengths == length)), float))
            sums = np.concatenate([[len(units)], units.sum(axis=0)])[None]
            yield pa.RecordBatch.from_arrays([pa.array([length], pa.int32()),
                                              as_lists(sums, pa.float64())], names=["dimensions", "sums"])


def _cells(batches: Iterator[pa.RecordBatch], means: dict[int, np.ndarray], planes: int,
           cosine: float) -> Iterator[pa.RecordBatch]:
    """Each vector once per cell that it lies in or near.  Bit p of a cell is 1 above
    plane p; bit p of ``lower`` is 1 if the vector is in cells below it."""
    reach = half_window(cosine)
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            units = unit_rows(as_matrix(part["vector"], float))
            off = (units - means[length]) @ random_lines(length, planes, 2)
            low, high = off < reach, off > -reach
            rows, cells = np.arange(len(units)), np.zeros(len(units), np.int64)
            for p in range(planes):
                above = high[rows, p]
                below = low[rows, p]
                cells = np.concatenate([cells[below], cells[above] | (1 << p)])
                rows = np.concatenate([rows[below], rows[above]])
            lower = (low.astype(np.int64) << np.arange(planes)).sum(axis=1)
            made = part.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*made.columns, pa.array(cells), pa.array(lower[rows], pa.int64())],
                names=[*made.schema.names, "cell", "lower"])


def _meetings(placed: DataFrame, block: int) -> DataFrame:
    """Deal the vectors of a cell that holds over ``block`` into blocks, every two of which
    meet under an (i, j) of their own."""
    place = ["label", "dimensions", "cell"]
    crowded = placed.groupBy(*place).agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    dealt = (placed.join(crowded, place, "left").withColumn("own", F.pmod(F.xxhash64("key"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    return dealt.withColumns({
        "i": F.least("own", "other"), "j": F.greatest("own", "other"),
        "side": F.when(F.col("own") <= F.col("other"), 0).otherwise(1)}).drop("blocks", "own", "other")


def group_near_vectors(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK,
                       id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns per row ``id_col``, n_links (other rows linked directly), component_id (the
    smallest id that links reach, its own included) and kept (true for the row with that
    id).  No pair below ``cosine`` is linked; one at the limit is missed with a
    probability of about 0.001, closer ones less often.

    Rows without a label, and null, empty or zero vectors or such with null or non-finite
    components, have no links.  Neither have rows without an id, which are kept with a
    null component.  Vectors of different length are not compared.  Repeated rows are
    linked like other copies; rows that share an id share its component.
    """
    rows = vectors.select(vectors[id_col].alias("id"), vectors[label_col].alias("label"),
                          vectors[vector_col].alias("vector"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite_vector(F.col("vector")) \
        & F.coalesce(F.exists("vector", lambda c: c != 0), F.lit(False))
    distinct = stored_once(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumns({"key": F.xxhash64("label", "vector"), "dimensions": F.size("vector")}),
        "distinct-vectors")

    largest = distinct.groupBy("label", "dimensions").count().agg(F.max("count")).first()[0] or 0
    planes = max(0, ceil(log(max(largest, 1) / block) / -log(split_share(cosine))))
    means = {length: np.array(sums) / n for length, (n, *sums) in summed_arrays(
        distinct.mapInArrow(_unit_sums, "dimensions int, sums array<double>"), "dimensions", "sums").items()}
    placed = distinct.mapInArrow(partial(_cells, means=means, planes=planes, cosine=cosine),
                                 StructType([*distinct.schema, StructField("cell", LongType()),
                                             StructField("lower", LongType())]))
    id_type = distinct.schema["id"].dataType.simpleString()
    found = stored_once(
        _meetings(placed, block).groupBy("label", "dimensions", "cell", "i", "j").applyInArrow(
            _linker(cosine),
            f"id {id_type}, key long, linked long, to_id {id_type}, to_key long"), "vector-links")

    # The smallest (id, key) of a component carries its smallest id.
    groups = components(found.where("to_key IS NOT NULL").select(
        F.struct("id", "key").alias("u"), F.struct(F.col("to_id").alias("id"), F.col("to_key").alias("key")).alias("v")))
    groups = groups.select("node.id", "node.key", F.col("component.id").alias("component"))
    linked = found.groupBy("id", "key").agg(F.sum("linked").alias("linked"))
    touched = (distinct.join(linked, ["id", "key"], "left").join(groups, ["id", "key"], "left")
               .where("copies > 1 OR linked > 0")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    met = rows.where(usable).join(touched, ["label", "vector"], "left") \
        .select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(None).cast("long").alias("n_links"),
                                       F.lit(None).cast(id_type).alias("component_id"))
    component = F.coalesce("component_id", "id")
    return met.union(alone).select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly equal stored embeddings."""
    return group_near_vectors(stored(spark, base_dir, "embeddings"))
