"""Removing passages that repeat anywhere in a corpus, exactly.

A passage is a window of consecutive words whose word sequence also starts elsewhere.
Two passes find them without shuffling every window.  First, count-min sketches of
the partitions' windows are merged; they overestimate counts, so no repeated window
is missed.  Then only the windows that the sketch takes for repeated are grouped and
counted exactly.  Of those groups just the mistaken ones, with a single member, go
back to their documents: there are few, and frequent passages never meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField

from rainmill.llm.hashing import window_hashes, word_hashes, word_spans
from rainmill.llm.rows import map_texts, stored
from rainmill.llm.sketch import cells_for, merge_sketches, partial_sketch

WINDOW = 35


def _windows(text: bytes, size: int, which: int = 0) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return window_hashes(word_hashes(data, *word_spans(data), which), size, which)


def _texts(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[bytes]:
    for batch in batches:
        for text in batch.column(column).cast(pa.binary()):
            yield text.as_py() or b""


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """True for each of ``length`` places inside a window starting at ``starts``."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def _mark_repeats(docs: DataFrame, window: int, columns: list[StructField],
                  finish: Callable[[bytes, np.ndarray, int], tuple]) -> DataFrame:
    """Find all repeated windows and apply ``finish`` to every text, the starts of its
    repeated windows, and the window size.  ``docs`` has the columns row and text."""
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = cells_for(chars // 5, per_key=2)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_sketch((_windows(t, window) for t in _texts(batches, 0)), cells)

    parts = docs.select("text").mapInArrow(sketch, "row int, block int, cells binary")
    shared = spark.sparkContext.broadcast(merge_sketches(parts, cells))

    # Rows with equal id and text share a name; their windows repeat by themselves.
    named = docs.withColumn("name", F.xxhash64("row", "text"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value.repeated
        for batch in batches:
            for name, text in zip(batch.column(0), _texts([batch], 1)):
                keys = _windows(text, window)
                starts = np.flatnonzero(repeated(keys))
                if len(starts):
                    second = _windows(text, window, 1)[starts]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[starts].view(np.int64)),
                        pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                        pa.array(np.full(len(starts), name.as_py(), np.int64)),
                        pa.array(starts.astype(np.int32))], ["a", "b", "name", "start"])

    mistaken = (named.select("name", "text")
                .mapInArrow(suspects, "a long, b int, name long, start int")
                .groupBy("a", "b")
                .agg(F.count("*").alias("n"), F.max("name").alias("name"),
                     F.max("start").alias("start"))
                .where("n = 1").groupBy("name").agg(F.collect_list("start").alias("single")))

    def start() -> Callable[..., tuple]:
        repeated = shared.value.repeated

        def judge(text: str, single: list[int] | None) -> tuple:
            data = text.encode("utf-8")
            maybe = repeated(_windows(data, window))
            if single:
                maybe[single] = False
            return finish(data, np.flatnonzero(maybe), window)
        return judge

    return map_texts(named.join(mistaken, "name", "left"), columns, start, "row",
                     given=["single"])


def _kept_words(data: bytes, starts: np.ndarray, window: int) -> tuple[int, int, bytes]:
    words = data.split()
    if not len(starts):
        return len(words), 0, b" ".join(words)
    kept = ~covered(starts, window, len(words))
    return len(words), int(len(words) - kept.sum()), b" ".join(compress(words, kept))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window that also starts anywhere else.

    Words are runs without ASCII white space, compared unchanged.  All windows are
    judged on the input, so every copy of a passage goes.  Returns ``id_col``,
    n_words, n_removed and kept (the words left, joined by one space).  Null, empty
    and shorter texts have no window and keep their words; equal rows are copies of
    each other.
    """
    def finish(data: bytes, starts: np.ndarray, size: int) -> tuple:
        n_words, n_removed, kept = _kept_words(data, starts, size)
        return n_words, n_removed, kept.decode("utf-8")

    rows = docs.select(docs[id_col].alias("row"), docs[text_col].alias("text"))
    return _mark_repeats(rows, window, [
        StructField("n_words", LongType(), False), StructField("n_removed", LongType(), False),
        StructField("kept", StringType(), False)], finish).withColumnRenamed("row", id_col)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each stored document repeat elsewhere, with a digest of the
    words that stay."""
    cleaned = remove_repeated_passages(stored(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
