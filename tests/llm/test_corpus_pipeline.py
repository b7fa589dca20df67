"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    rng = random.Random(1)
    text = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(200)) for _ in range(4)]
    passage = " ".join(text[3].split()[:40])
    rows = [(1, text[0]), (2, text[0] + " end"), (3, text[1] + " a@b.example"), (4, "short"),
            (5, None), (6, text[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in result.collect()) == [1, 3]
