"""The sliced ordered scans equal a plain per-key scan, whatever the slicing."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainmill.operators.sequence import (
    exact_percentile, global_rank, last_value_before, next_row, previous_row, running_max_before,
    running_sums_before, seq_bucket,
)

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]),            # key
              st.integers(min_value=0, max_value=60),       # value (None below)
              st.booleans()),                               # value missing
    min_size=0, max_size=40)


def frame(spark, rows):
    data = [(k, i, None if miss else v) for i, (k, v, miss) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, o long, v long"), data


def brute(data):
    by_key: dict[str, list[tuple]] = {}
    for k, o, v in sorted(data, key=lambda r: r[1]):
        by_key.setdefault(k, []).append((o, v))
    return by_key


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, width=st.integers(min_value=1, max_value=7))
def test_previous_and_next(spark, rows, width):
    df, data = frame(spark, rows)
    bucket = seq_bucket("o", width)
    prev = {r.o: (r.prev_o, r.prev_v) for r in
            previous_row(df, ["k"], ["o"], ["v"], bucket=bucket).collect()}
    nxt = {r.o: (r.next_o, r.next_v) for r in
           next_row(df, ["k"], ["o"], ["v"], bucket=bucket).collect()}
    for seq in brute(data).values():
        for i, (o, v) in enumerate(seq):
            assert prev[o] == (seq[i - 1] if i > 0 else (None, None))
            assert nxt[o] == (seq[i + 1] if i + 1 < len(seq) else (None, None))


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, width=st.integers(min_value=1, max_value=7))
def test_last_value_before(spark, rows, width):
    df, data = frame(spark, rows)
    got = {r.o: r.before for r in
           last_value_before(df, ["k"], ["o"], "v", "before", bucket=seq_bucket("o", width)).collect()}
    for seq in brute(data).values():
        last = None
        for o, v in seq:
            assert got[o] == last
            if v is not None:
                last = v


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, width=st.integers(min_value=1, max_value=7))
def test_running_max_before_global(spark, rows, width):
    df, data = frame(spark, rows)
    got = {r.o: r.ahead for r in
           running_max_before(df, [], ["o"], "v", "ahead", bucket=seq_bucket("o", width)).collect()}
    best = None
    for _, o, v in sorted(data, key=lambda r: r[1]):
        assert got[o] == best
        if v is not None:
            best = v if best is None else max(best, v)


@pytest.mark.parametrize("n", [0, 1, 37])
def test_global_rank_is_dense_and_ordered(spark, n):
    rng = random.Random(n)
    data = [(rng.randint(0, 5), f"d{i}") for i in range(n)]
    df = spark.createDataFrame(data, "x int, d string").repartition(5)
    ranked = global_rank(df, [F.col("x"), F.col("d")]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, n + 1))
    order = [(r.x, r.d) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert order == sorted(data)


@settings(max_examples=10, deadline=None)
@given(rows=ROWS, width=st.integers(min_value=1, max_value=7))
def test_running_sums(spark, rows, width):
    df, data = frame(spark, rows)
    got = {r.o: (r.total, r.rows) for r in running_sums_before(
        df, ["k"], ["o"], {"total": F.col("v"), "rows": F.lit(1)}, seq_bucket("o", width)).collect()}
    for seq in brute(data).values():
        for i, (o, _) in enumerate(seq):
            assert got[o] == (sum(v or 0 for _, v in seq[:i]), i)


@settings(max_examples=10, deadline=None)
@given(rows=ROWS, width=st.integers(min_value=1, max_value=70), percent=st.sampled_from([1, 50, 95, 100]))
def test_exact_percentile(spark, rows, width, percent):
    df, data = frame(spark, rows)
    got = {r.k: r.p for r in exact_percentile(df, ["k"], "v", percent, "p", width).collect()}
    want = {}
    for k, seq in brute(data).items():
        values = sorted(v for _, v in seq if v is not None)
        if values:
            want[k] = next(v for i, v in enumerate(values, 1) if 100 * i >= percent * len(values))
    assert got == want
