"""Removing byte strings that repeat anywhere in a corpus, exactly.

A string repeats if its bytes also start anywhere else, in the same document or in
another.  Equal strings are first brought together: every window of the given length
picks one of its positions by content alone (the smallest hash of a short stretch),
and windows that pick the same position form a segment, filed under the stretch found
there.  Stretches that occur once are done, and equal segments are counted as one.
The rest is dealt into shards by stretch; each shard sorts its suffixes by external
induced sorting, and windows that repeat are neighbours in that order.  A stretch with
too many distinct surroundings for one task, such as a footer's, is not sorted: its
windows are counted by 128-bit hash instead, spread over all tasks.

Only what is unique among the suspects goes back to the documents, as ranges.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from rainmill.llm.components import stored_once
from rainmill.llm.hashing import _BYTES, window_hashes
from rainmill.llm.passages import covered
from rainmill.llm.rows import map_texts, stored
from rainmill.llm.sketch import cells_for, merge_sketches, partial_sketch
from rainmill.llm.suffix_sort import suffix_order

LENGTH = 400
#: Bytes of the stretch that names a position.
STRETCH = 32
#: Bytes of segments that one task sorts on average; sorting takes about 100 times as much
#: memory.
SHARD_BYTES = 1 << 21
#: Bytes of distinct segments under one stretch that a shard takes at most.
STRETCH_BYTES = 1 << 21


def segments(data: np.ndarray, length: int, stretch: int) -> tuple[np.ndarray, ...]:
    """(first window, windows, position, key) of every segment of a text: consecutive
    windows that pick the same position, and the hash of the stretch there."""
    hashes = window_hashes(_BYTES[0][data], stretch)
    n = len(data) - length + 1
    if n <= 0:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, hashes[:0]
    # The position breaks ties, so that the first of equal stretches is picked.
    least = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    reach, wide = 1, length - stretch + 1
    while 2 * reach <= wide:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < wide:
        least = np.minimum(least[:n], least[wide - reach:])
    picked = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    return first, np.diff(first, append=n), picked[first], hashes[picked[first]]


def unique_windows(texts: np.ndarray, starts: np.ndarray, counts: np.ndarray,
                   length: int) -> np.ndarray:
    """Which windows of joined segments start with bytes found nowhere else in them.

    ``texts`` holds the segments, each followed by a 0; a segment begins at ``starts``
    and has ``counts`` windows.  The result has an entry per window, in order.
    """
    begins = np.concatenate([[0], np.cumsum(counts)])
    window = np.full(len(texts), -1, np.int64)
    places = np.arange(begins[-1]) + np.repeat(starts - begins[:-1], counts)
    window[places] = np.arange(begins[-1])
    ordered = window[suffix_order(texts, length)]
    ordered = ordered[ordered >= 0]
    # Neighbours in suffix order that agree over the whole length repeat.
    first, second = (window_hashes(mix[texts & 255] + texts.astype(np.uint64), length, k)
                     [places[ordered]] for k, mix in enumerate(_BYTES))
    same = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
    unique = np.ones(begins[-1], bool)
    unique[ordered[1:][same]] = unique[ordered[:-1][same]] = False
    return unique


def _shard(length: int):
    """Ranges of unique windows among one shard's segments."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, names, firsts, copies, sizes = ([] for _ in range(6))
        with tempfile.TemporaryDirectory(prefix="shard-") as folder:
            path = os.path.join(folder, "segments")
            with open(path, "wb") as joined:
                for batch in batches:
                    for held, column in zip((keys, counts, names, firsts, copies),
                                            ("key", "windows", "name", "first", "copies")):
                        held.append(batch[column].to_numpy())
                    for text in batch["bytes"]:
                        symbols = np.frombuffer(text.as_py(), np.uint8).astype(np.uint16) + 1
                        sizes.append(len(symbols) + 1)
                        joined.write(np.append(symbols, 0).astype(np.uint16).tobytes())
            keys, counts, names, firsts, copies = map(
                np.concatenate, (keys, counts, names, firsts, copies))
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            unique = np.repeat(copies == 1, counts)
            # A stretch with a single segment has nothing to be compared with.
            _, which, members = np.unique(keys, return_inverse=True, return_counts=True)
            shared = np.flatnonzero(members[which] > 1)
            if len(shared):
                texts = np.memmap(path, np.uint16, "r")
                parts = np.concatenate([texts[starts[i]:starts[i] + sizes[i]] for i in shared])
                lengths = np.array(sizes)[shared]
                unique[np.repeat(members[which] > 1, counts)] &= unique_windows(
                    parts, np.cumsum(lengths) - lengths, counts[shared], length)
                del texts
        owner = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        edge = np.diff(unique.astype(np.int8), prepend=0) != 0
        edge |= np.diff(owner, prepend=-1) != 0
        begin = np.flatnonzero(edge)
        span = np.diff(begin, append=len(owner))
        begin, span = begin[unique[begin]], span[unique[begin]]
        yield pa.RecordBatch.from_arrays([
            pa.array(names[owner[begin]], pa.int64()),
            pa.array(firsts[owner[begin]] + place[begin], pa.int64()),
            pa.array(span, pa.int64())], ["name", "first", "n"])
    return search


def _unique_by_hash(crowded: DataFrame, length: int) -> DataFrame:
    """The same ranges by counting windows: no task holds more than its share."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first, copies, text in zip(*(batch[c].to_pylist() for c in (
                    "name", "first", "copies", "bytes"))):
                data = np.frombuffer(text, np.uint8)
                a, b = (window_hashes(mix[data], length, k) for k, mix in enumerate(_BYTES))
                yield pa.RecordBatch.from_arrays([
                    pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                    pa.array(np.full(len(a), name, np.int64)),
                    pa.array(first + np.arange(len(a), dtype=np.int64)),
                    pa.array(np.full(len(a), copies, np.int64))], ["a", "b", "name", "first", "copies"])

    return (crowded.select("name", "first", "copies", "bytes")
            .mapInArrow(windows, "a long, b long, name long, first long, copies long")
            .groupBy("a", "b").agg(F.sum("copies").alias("copies"), F.min("name").alias("name"),
                                   F.min("first").alias("first"))
            .where("copies = 1").select("name", "first", F.lit(1).cast("long").alias("n")))


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, stretch: int = STRETCH,
                          id_col: str = "doc_id", text_col: str = "text",
                          stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts
    anywhere else.

    Texts are compared as UTF-8 bytes, and no string crosses from one into the next.
    All strings are judged on the input, so every copy goes.  Returns ``id_col``,
    n_bytes, n_removed, n_spans (removed stretches) and kept (binary: a cut may fall
    inside a character).  Null, empty and shorter texts stay whole; equal rows are
    copies of each other.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].alias("row"), docs[text_col].cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = cells_for(2 * size // (length - stretch + 2))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                yield segments(np.frombuffer(text.as_py() or b"", np.uint8), length, stretch)[3]

    parts = rows.select("text").mapInArrow(lambda b: partial_sketch(keys(b), cells),
                                           "row int, block int, cells binary")
    shared = spark.sparkContext.broadcast(merge_sketches(parts, cells))
    named = rows.withColumn("name", F.xxhash64("row", "text"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value.repeated
        for batch in batches:
            found: list[list] = [[] for _ in range(5)]
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                text = text.as_py() or b""
                first, windows, _, key = segments(np.frombuffer(text, np.uint8), length, stretch)
                chosen = np.flatnonzero(repeated(key))
                for values, more in zip(found, (
                        key[chosen].view(np.int64).tolist(), [name] * len(chosen),
                        first[chosen].tolist(), windows[chosen].tolist(),
                        [text[a:a + w + length - 1] for a, w in zip(
                            first[chosen].tolist(), windows[chosen].tolist())])):
                    values += more
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(found, (*[pa.int64()] * 4, pa.binary()))],
                ["key", "name", "first", "windows", "bytes"])

    distinct = stored_once(
        named.select("name", "text")
        .mapInArrow(suspects, "key long, name long, first long, windows long, bytes binary")
        .withColumn("digest", F.unhex(F.md5("bytes")))
        .groupBy("key", "digest").agg(
            F.count("*").alias("copies"),
            F.first(F.struct("name", "first", "windows", "bytes")).alias("one"))
        .select("key", "copies", "one.*"), "segments")
    # Few by nature: each takes more than stretch_bytes of the corpus.
    crowded = F.broadcast(distinct.groupBy("key").agg(
        F.sum(F.col("windows") + length - 1).alias("size")).where(F.col("size") > stretch_bytes))
    search = _shard(length)
    to_sort = distinct.agg(F.sum(F.col("windows") + length - 1)).first()[0] or 0

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search(batches)

    singles = (distinct.join(crowded, "key", "left_anti").withColumn("shard", F.pmod("key", F.lit(to_sort // SHARD_BYTES + 1)))
               .groupBy("shard").applyInArrow(shard, "name long, first long, n long")
               .unionByName(_unique_by_hash(distinct.join(crowded, "key", "left_semi"), length))
               .groupBy("name").agg(F.collect_list(F.struct("first", "n")).alias("singles")))

    def start():
        repeated = shared.value.repeated

        def cut(text: str, singles: list[dict] | None) -> tuple:
            data = np.frombuffer(text.encode("utf-8"), np.uint8)
            _, windows, _, key = segments(data, length, stretch)
            removed = np.repeat(repeated(key), windows)
            for single in singles or ():
                removed[single["first"]:single["first"] + single["n"]] = False
            gone = covered(np.flatnonzero(removed), length, len(data))
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            return len(data), int(gone.sum()), spans, data[~gone].tobytes()
        return cut

    return map_texts(named.join(singles, "name", "left"), [
        *(StructField(c, LongType(), False) for c in ("n_bytes", "n_removed", "n_spans")),
        StructField("kept", BinaryType(), False)], start, "row",
        given=["singles"]).withColumnRenamed("row", id_col)


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of each stored document repeat elsewhere, with a digest of what
    stays."""
    cleaned = remove_repeated_bytes(stored(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))
