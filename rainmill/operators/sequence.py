"""Ordered scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sorts every row of a key in one
task; with one device holding a third of a log, that task is the whole job.
These helpers partition by (key, bucket) instead, where the bucket is a coarse
slice of the order (an hour of time, a block of sequence numbers), run the
window inside each slice, and carry values across slice boundaries through a
small per-(key, bucket) summary whose size is bounded by the number of slices,
not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainmill.session import work_dir

# Default slice widths: an hour of event time, or a block of 2^20 sequence numbers.
HOUR_MICROS = 3_600_000_000
SEQ_BLOCK = 1 << 20


def time_bucket(ts: str | Column, width_micros: int = HOUR_MICROS) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(width_micros)).cast("long")


def seq_bucket(seq: str | Column, block: int = SEQ_BLOCK) -> Column:
    seq = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(seq / F.lit(block)).cast("long")


def _same_slice(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition of rows to their slice summary.

    Plain equality on (keys, bucket), the same columns the windows partition
    by, so the large side keeps its partitioning and is not shuffled again.
    Keys must be non-null.
    """
    conds = [rows[k] == summary[f"_k_{k}"] for k in keys] + \
        [rows["_bucket"] == summary["_k_bucket"]]
    return reduce(lambda a, c: a & c, conds)


def _default_bucket(order: Sequence[str], df: DataFrame) -> Column:
    first = order[0]
    kind = dict(df.dtypes)[first]
    if kind.startswith("timestamp"):
        return time_bucket(first)
    return seq_bucket(first)


def _neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               carry: Sequence[str], bucket: Column | str | None, forward: bool,
               prefix: str, keep_bucket: bool = False) -> DataFrame:
    keys, order, carry = list(keys), list(order), list(carry)
    cols = order + [c for c in carry if c not in order]
    packed = F.struct(*[F.col(c) for c in cols])
    if isinstance(bucket, str) and bucket in keys:
        # Every key is one slice, so nothing is carried across.
        w = Window.partitionBy(*keys).orderBy(*order)
        found = df.withColumn("_local", F.lead(packed).over(w) if forward else F.lag(packed).over(w))
        return found.select(*df.columns, *[F.col("_local").getField(c).alias(prefix + c) for c in cols])
    if isinstance(bucket, str):
        # Slices already assigned by an earlier scan: keep its partitioning.
        b = df.withColumnRenamed(bucket, "_bucket") if bucket != "_bucket" else df
    else:
        bucket = _default_bucket(order, df) if bucket is None else bucket
        b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = F.lead(packed).over(w) if forward else F.lag(packed).over(w)
    b = b.withColumn("_local", local)
    edge = F.min(packed) if forward else F.max(packed)
    summary = b.groupBy(*keys, "_bucket").agg(edge.alias("_edge"))
    ws = Window.partitionBy(*keys).orderBy("_bucket")
    across = F.lead("_edge").over(ws) if forward else F.lag("_edge").over(ws)
    summary = summary.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                             F.col("_bucket").alias("_k_bucket"), across.alias("_across"))
    joined = b.join(summary, _same_slice(b, summary, keys), "left")
    nb = F.coalesce(F.col("_local"), F.col("_across"))
    base_cols = [c for c in b.columns if c not in ("_bucket", "_local")]
    kept = [F.col("_bucket")] if keep_bucket else []
    return joined.select(*[b[c] for c in base_cols], *kept,
                         *[nb.getField(c).alias(prefix + c) for c in cols])


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 carry: Sequence[str], bucket: Column | str | None = None,
                 prefix: str = "prev_", keep_bucket: bool = False) -> DataFrame:
    """Add ``prev_<c>`` for the order and carry columns of the row before, per key.

    ``order`` must be unique within a key.  The first row of a key gets nulls.
    ``bucket`` is a slice expression, or the name of a slice column kept by an
    earlier scan (``keep_bucket``), whose partitioning is then reused.  Where few rows
    share a key, name one of the keys: each key is then scanned whole, without a join.
    """
    return _neighbour(df, keys, order, carry, bucket, False, prefix, keep_bucket)


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             carry: Sequence[str], bucket: Column | str | None = None,
             prefix: str = "next_", keep_bucket: bool = False) -> DataFrame:
    """Add ``next_<c>`` for the order and carry columns of the row after, per key."""
    return _neighbour(df, keys, order, carry, bucket, True, prefix, keep_bucket)


def last_value_before(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      value: str, out: str, bucket: Column | None = None) -> DataFrame:
    """``out`` = the last non-null ``value`` strictly before each row, per key."""
    keys, order = list(keys), list(order)
    bucket = _default_bucket(order, df) if bucket is None else bucket
    b = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    # Last non-null value of each bucket (null when the bucket has none).
    summary = (b.groupBy(*keys, "_bucket")
               .agg(F.max(F.when(F.col(value).isNotNull(), packed)).getField("_v")
                    .alias("_last")))
    ws = Window.partitionBy(*keys).orderBy("_bucket") if keys else Window.orderBy("_bucket")
    ws = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                             F.col("_bucket").alias("_k_bucket"),
                             F.last("_last", ignorenulls=True).over(ws).alias("_before"))
    joined = b.join(summary, _same_slice(b, summary, keys), "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(F.col("_local"), F.col("_before")).alias(out))


def attach_in_force(events: DataFrame, periods: DataFrame, keys: dict[str, str], at: Column,
                    start: str, values: Sequence[str], out: str = "in_force",
                    end: str | None = None, until: Column | None = None,
                    day: str | None = None) -> DataFrame:
    """Add ``out``, a struct of ``values``: the row of ``periods`` in force at ``at``.

    ``keys`` maps event columns to period columns.  The row in force is the one
    with the greatest ``start`` up to and including ``at``; ``periods`` holds one row
    per key and start, and ``end`` names the column with the key's next start if it has
    one.  Every event stays; without a row in force, a key or a time, ``out`` is null.

    Each period is listed once per UTC day that it covers, up to ``until``, which no
    event may exceed (without it, the events are read once more for their latest time).
    Events join on key and day, so they are shuffled once at most, and each meets only
    the periods of its own day, however long the key's history is.  ``day`` names an event
    column with the UTC date of ``at``: events partitioned by key and that column stay in place.
    """
    until = events.select(F.max(at)).scalar() if until is None else until
    known = periods.dropna(subset=[*keys.values(), start])
    if end is None:
        known = next_row(known, [*keys.values()], [start], [])
        end = f"next_{start}"
    names = [f"_key{i}" for i in range(len(keys))]
    by_day = known.where(F.col(start) <= until).select(
        *[F.col(c).alias(n) for n, c in zip(names, keys.values())],
        F.col(start).alias("_from"), F.col(end).alias("_to"), F.struct(*values).alias(out),
        F.explode(F.sequence(F.to_date(start), F.to_date(F.least(end, until)))).alias("_in_force_day"))
    same = [F.col(c) == F.col(n) for c, n in zip(keys, names)]
    same.append((F.to_date(at) if day is None else F.col(day)) == F.col("_in_force_day"))
    # Size estimates do not see how often a period is listed, so without the hint the whole
    # list could pass through the driver to every executor.
    found = events.join(by_day.hint("merge"), reduce(lambda a, b: a & b, same) & (
        at >= F.col("_from")) & (F.col("_to").isNull() | (at < F.col("_to"))), "left")
    return found.select(*events.columns, out)


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       value: str, out: str, bucket: Column | None = None) -> DataFrame:
    """``out`` = the greatest ``value`` among rows strictly before, per key.

    With no keys this is a running maximum over the whole table, still split
    into buckets so that no single task sorts everything.
    """
    keys, order = list(keys), list(order)
    bucket = _default_bucket(order, df) if bucket is None else bucket
    b = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_local", F.max(value).over(w))
    summary = b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_m"))
    ws = Window.partitionBy(*keys).orderBy("_bucket") if keys else Window.orderBy("_bucket")
    ws = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                             F.col("_bucket").alias("_k_bucket"),
                             F.max("_m").over(ws).alias("_before"))
    joined = b.join(summary, _same_slice(b, summary, keys), "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.greatest(F.col("_local"), F.col("_before")).alias(out))


def running_sums_before(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        sums: dict[str, Column], bucket: Column | str | None = None) -> DataFrame:
    """Add columns with the sums of values over all rows strictly before each row, per
    key; 0 before the first.

    ``sums`` maps the new names to the values.  The difference between two rows is the
    sum over what lies between them, so sums over many overlapping ranges cost two reads
    each.  Values of whole-number or decimal type make it exact.  ``bucket`` may name one
    of the keys: each key is then scanned whole, without a join.
    """
    keys, order = list(keys), list(order)
    if isinstance(bucket, str) and bucket in keys:
        w = (Window.partitionBy(*keys).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
        return df.withColumns({n: F.coalesce(F.sum(v).over(w), F.lit(0)) for n, v in sums.items()})
    b = df.withColumns({"_bucket": _default_bucket(order, df) if bucket is None else bucket,
                        **{f"_v_{n}": v for n, v in sums.items()}})
    w = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumns({f"_local_{n}": F.sum(f"_v_{n}").over(w) for n in sums})
    ws = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = b.groupBy(*keys, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_v_{n}") for n in sums])
    summary = summary.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                             F.col("_bucket").alias("_k_bucket"),
                             *[F.sum(f"_v_{n}").over(ws).alias(f"_before_{n}") for n in sums])
    joined = b.join(summary, _same_slice(b, summary, keys), "left")
    return joined.select(*[df[c] for c in df.columns], *[
        (F.coalesce(f"_local_{n}", F.lit(0)) + F.coalesce(f"_before_{n}", F.lit(0))).alias(n)
        for n in sums])


def exact_percentile(rows: DataFrame, keys: Sequence[str], value: str, percent: int,
                     out: str, width: int = 1_000_000) -> DataFrame:
    """Per key the smallest whole-numbered ``value`` that at least ``percent`` % of its
    values do not exceed; nulls do not count.

    Values are counted, not gathered: first per range of ``width``, which tells the range
    that holds the answer, then one by one within that range alone.  So no task ever
    holds more than ``width`` different values of a key.
    """
    keys = list(keys)
    counts = (rows.where(F.col(value).isNotNull())
              .groupBy(*keys, F.floor(F.col(value) / width).alias("_range"), value)
              .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in")).select(
        *keys, "_range", F.sum("_in").over(w).alias("_all"),
        F.sum("_in").over(w.orderBy("_range")).alias("_upto"), "_in")
    reached = F.col("_upto") * 100 >= F.col("_all") * percent
    holds = ranges.where(reached & ((F.col("_upto") - F.col("_in")) * 100 < F.col("_all") * percent))
    within = counts.join(holds, [*keys, "_range"]).withColumn(
        "_upto", F.col("_upto") - F.col("_in") + F.sum("_n").over(w.orderBy(value)))
    return within.where(reached).groupBy(*keys).agg(F.min(value).alias(out))


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order without gathering them in one task.

    The frame is range-partitioned by the sort; each row's number is its
    position inside its range partition plus the sizes of all earlier
    partitions (a summary with one row per partition).  The sorted frame is
    checkpointed once (to the shared checkpoint folder) so that the sizes and
    the positions come from the same range partitioning.
    """
    work_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = (sizes.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
        .fillna(0, ["_offset"]))
    w = Window.partitionBy("_part").orderBy(*order)
    numbered = ordered.withColumn("_local", F.row_number().over(w))
    return (numbered.join(F.broadcast(before), "_part")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_part", "_local", "_offset"))
