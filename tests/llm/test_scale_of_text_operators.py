"""Rows and texts that once made a text operator slow, uneven or wrong.

All texts are made up for the tests.
"""

from __future__ import annotations

import time
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import functions as F

from rainmill.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, newer_letters
from rainmill.llm import ngram_join
from rainmill.llm.ngram_join import group_near_duplicates
from rainmill.llm.personal_data import PersonalDataFinder
from rainmill.session import work_dir


def test_every_letter_is_split_as_the_library_does():
    """Pairs of bytes that only join inside one piece show where the pieces end."""
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {b"a" + bytes([b]): 256 + b for b in range(256)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(ranks)
    letters = [c for c in map(chr, range(0x80, 0x110000)) if regex.match(r"[\p{L}\p{N}]", c)]
    for start in range(0, len(letters), 5000):
        text = " ".join(f"a{c}a" for c in letters[start:start + 5000])
        assert bpe.encode(text) == library.encode_ordinary(text)
    assert not set("éßΩж漢字あ५") & set(newer_letters())


def test_long_runs_of_digits_are_read_once():
    began = time.monotonic()
    assert PersonalDataFinder().spans("7" * 1_000_000 + " 10.0.0.1 " + "1." * 100_000)[0] == (
        "ip", 1_000_001, 1_000_009)
    assert time.monotonic() - began < 20


def test_documents_without_a_partner_stay_spread(spark):
    """No join gathers them in one task, whatever their number."""
    texts = spark.range(4000, numPartitions=8).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", *[
            F.md5(F.concat_ws("-", "id", F.lit(i))) for i in range(6)]).alias("text"))
    texts = texts.union(texts.where("doc_id < 10").select(F.col("doc_id") + 5000, "text"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        groups = group_near_duplicates(texts)
        sizes = [r["count"] for r in groups.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4010 and max(sizes) < 2000
    assert groups.where("component_id <> doc_id").count() == 10


def test_a_common_passage_does_not_bring_unlike_documents_together(spark, monkeypatch):
    """Only near copies are compared, however many documents have the same notice."""
    compared, link = [], ngram_join._cluster_links
    monkeypatch.setattr(ngram_join, "_cluster_links", lambda sets, clusters, *rest: (
        compared.append(clusters), link(sets, clusters, *rest))[1])
    notice = " ".join(f"notice{i}" for i in range(40))
    own = [" ".join(f"w{n}x{i}" for i in range(400)) for n in range(40)]
    texts = [f"{text} {notice}{end}" for text in own for end in ("", " end")]
    groups = group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 for i in range(80)}
    assert {r["count"] for r in compared[0].groupBy("component").count().collect()} == {2}


def test_sets_of_copies_are_not_kept_on_disk(spark):
    """Once one set of each kind is picked, those of its copies make room."""
    def tables():
        return {p for p in Path(work_dir(spark).removeprefix("file:")).glob("rainmill/*")}

    before, text = tables(), " ".join(f"word{i}" for i in range(5000))
    ngram_join.keep_one_per_group(spark.range(60).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")))
    sets = [p for p in tables() - before if "grams" in spark.read.parquet(str(p)).columns]
    assert sum(spark.read.parquet(str(p)).count() for p in sets) == 1
