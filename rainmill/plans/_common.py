"""Shared plumbing for the job functions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rainmill.session import fresh_dir, use_utc
from rainmill.sources.tables import read_table


def tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base_dir, n) for n in names]


def output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, label)


def write_parts(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write one output of a job.

    Without ``partition_by`` the path must not exist yet: a job never
    replaces a folder it did not write in the same run, so rerunning into the
    same folder fails instead of writing twice.  With ``partition_by`` (a
    micro-batch id of a streaming job) only the partitions named in ``df`` are
    replaced: a retried micro-batch rewrites its own output, nothing else.
    """
    if not partition_by:
        df.write.mode("errorifexists").parquet(path)
        return
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_missing(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet, so that
    writing the same rows again changes nothing."""
    held = written(rows.sparkSession, path)
    if held is not None:
        rows = rows.join(held.select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(path)
