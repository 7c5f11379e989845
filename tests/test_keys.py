"""Keyed primitives against direct computations."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickflow.operators.keys import (
    first_by_key, halo_chunks, latest_by_key, previous_value, row_index, running_max, running_sum,
    with_lookaround,
)


def _frame(spark):
    rnd = random.Random(7)
    rows = []
    for key, n in (("hot", 900), ("a", 5), ("b", 1)):
        t = 0
        for _ in range(n):
            t += rnd.choice([1, 1, 2, 50])
            rows.append((key, t, rnd.uniform(-1, 1)))
    return spark.createDataFrame(rows, "k string, t bigint, v double")


def test_row_index_equals_row_number(spark):
    df = _frame(spark)
    got = row_index(df, "k", "t", chunk_span=40, index_as="i")
    want = df.withColumn("i", F.row_number().over(Window.partitionBy("k").orderBy("t")) - 1)
    assert got.select("k", "t", "i").exceptAll(want.select("k", "t", "i")).count() == 0
    assert got.count() == df.count()


def test_running_sum_max_and_previous_value(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumn("s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("p", F.lag("v").over(w))
    got = running_sum(df, "k", "t", "v", 30, "s")
    got = running_max(got, "k", "t", "v", 30, "m", exclusive=True)
    got = previous_value(got, "k", "t", "v", 30, "p")
    a = {(r.k, r.t): r for r in got.collect()}
    for r in want.collect():
        g = a[(r.k, r.t)]
        assert abs(g.s - r.s) < 1e-9
        assert (g.m is None and r.m is None) or abs(g.m - r.m) < 1e-12
        assert (g.p is None and r.p is None) or g.p == r.p


def test_lookaround_equals_unsplit_windows(spark):
    df = _frame(spark)

    def cols(w, idx):
        return {"lag3": F.lag("v", 3).over(w), "lead2": F.lead("v", 2).over(w),
                "avg5": F.avg("v").over(w.rowsBetween(-4, 0))}

    got = with_lookaround(df, "k", "t", cols, lookback=4, lookahead=2, chunk_rows=20, chunk_span=100)
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumns(cols(w, None))
    keep = ["k", "t", "lag3", "lead2"]
    assert got.select(*keep).exceptAll(want.select(*keep)).count() == 0
    assert got.count() == df.count()
    a = {(r.k, r.t): r.avg5 for r in got.collect()}
    for r in want.collect():
        assert abs(a[(r.k, r.t)] - r.avg5) < 1e-12


def test_halo_copies(spark):
    df = spark.range(25).withColumnRenamed("id", "i")
    got = halo_chunks(df, "i", chunk_rows=10, lookback=3, lookahead=1).collect()
    halo = sorted((r.i, r._chunk) for r in got if r._halo)
    assert halo == [(7, 1), (8, 1), (9, 1), (10, 0), (17, 2), (18, 2), (19, 2), (20, 1)]


def test_latest_and_first_by_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", 2, None)],
                               "k string, t int, s string")
    latest = {r.k: (r.t, r.s, r.n) for r in latest_by_key(df, ["k"], ["t"], count_as="n").collect()}
    assert latest == {"a": (3, "z", 3), "b": (2, None, 1)}
    first = {r.k: (r.t, r.s) for r in first_by_key(df, ["k"], ["t"]).collect()}
    assert first == {"a": (1, "x"), "b": (2, None)}
