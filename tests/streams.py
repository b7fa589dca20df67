"""Feeding a stored table to a stream job as several files, with a restart."""

from __future__ import annotations

from pathlib import Path
from rainmill.schemas import TABLES


def split_table(spark, src_dir, dst_dir, name, parts, order="seq"):
    """Copy one table as ``parts`` files, in arrival order, into a new folder."""
    df = spark.read.schema(TABLES[name]).parquet(f"{src_dir}/{name}.parquet")
    rows = df.orderBy(order if order in df.columns else df.columns[0]).collect()
    chunk = max(1, -(-len(rows) // parts))
    files = []
    for i in range(parts):
        piece = rows[i * chunk:(i + 1) * chunk]
        if not piece:
            break
        folder = Path(dst_dir) / f"piece-{i:03d}"
        spark.createDataFrame(piece, TABLES[name]).coalesce(1).write.parquet(str(folder))
        files.append(next(folder.glob("part-*.parquet")))
    return files


def copy_static(spark, src_dir, dst_dir, names):
    for name in names:
        spark.read.schema(TABLES[name]).parquet(f"{src_dir}/{name}.parquet") \
            .write.parquet(f"{dst_dir}/{name}.parquet")
