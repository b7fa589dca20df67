"""Shared plumbing of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rainmill.session import use_utc
from rainmill.sources.tables import table_path


def stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored corpus table (``documents``, ``benchmark``, ...)."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def map_texts(docs: DataFrame, columns: list[StructField],
              start: Callable[[], Callable[[str], tuple]],
              id_col: str = "doc_id", text_col: str = "text",
              keep: list[str] | None = None, given: list[str] | None = None) -> DataFrame:
    """Apply a Python function to every text, batch by batch and without a shuffle.

    ``start`` runs once per task and returns the function; it gets each whole
    text (a null as the empty string) and returns one value per field of
    ``columns``; values of the columns in ``given`` follow the text as further
    arguments.  The result has ``id_col`` (and the columns in ``keep``)
    unchanged, then ``columns``.  One row in, one row out: repeated ids and
    null ids pass through.
    """
    kept = [id_col, *(keep or [])]
    schema = StructType([*(docs.schema[c] for c in kept), *columns])
    n_kept = len(kept)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        function = start()
        arrow = to_arrow_schema(schema)
        for batch in batches:
            texts = (x.as_py() or "" for x in batch.column(n_kept))
            others = (c.to_pylist() for c in batch.columns[n_kept + 1:])
            rows = [function(*x) for x in zip(texts, *others)]
            made = zip(*rows) if rows else ([] for _ in columns)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).cast(arrow.field(i).type) for i in range(n_kept)),
                 *(pa.array(list(v), arrow.field(n_kept + i).type) for i, v in enumerate(made))],
                schema=arrow)

    # Kept columns may carry the text too, so it travels under a name of its own.
    source = docs.select(*(docs[c].alias(f"k{i}") for i, c in enumerate(kept)),
                         docs[text_col].cast("string").alias("t"),
                         *(docs[c].alias(f"g{i}") for i, c in enumerate(given or [])))
    return source.mapInArrow(run, schema)
