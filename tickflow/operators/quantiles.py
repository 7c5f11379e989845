"""Exact linear-interpolated quantiles without holding a column in one task.

The quantile q of n values is at 0-based position q * (n - 1): the values of
rank floor and floor + 1, interpolated. Spark's exact ``percentile`` merges a
value->count map of the whole column in one task; here instead:

1. one aggregate gives n and approximate quantiles just below and above each
   target (``percentile_approx``, rank error about n / accuracy), a bracket
   that contains the target ranks;
2. one aggregate counts the values below each bracket;
3. only the distinct values inside the brackets are ranked, with their counts, by
   a window per (column, quantile), and the two target ranks read. A value that
   many rows share is one row there.

If a bracket misses its ranks (it cannot with the chosen margin, but the
check is cheap) the column falls back to ``percentile``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.scalars import is_missing

ACCURACY = 10_000
MARGIN = 5.0 / ACCURACY


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*items)).alias("x")).select("x.column", "x.value").filter(
        ~is_missing(F.col("value")))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, dict]:
    """{column: {"n": n, prob: value}} of exact quantiles (None when no values)."""
    spark = df.sparkSession
    long = _long(df, columns)
    edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-MARGIN, MARGIN)})
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(*[F.lit(e) for e in edges]), ACCURACY).alias("edges"),
    ).collect()
    info = {r.column: (r.n, dict(zip(edges, r.edges))) for r in stats}
    rows = []
    for c in columns:
        if c not in info:
            continue
        n, approx = info[c]
        for i, p in enumerate(probs):
            pos = p * (n - 1)
            lo = approx[min(1.0, max(0.0, p - MARGIN))]
            hi = approx[min(1.0, max(0.0, p + MARGIN))]
            rows.append((c, i, float(lo), float(hi), int(math.floor(pos)), float(pos - math.floor(pos))))
    out: dict[str, dict] = {c: {"n": info.get(c, (0, None))[0]} for c in columns}
    if not rows:
        return out
    brackets = spark.createDataFrame(rows, "column string, q int, lo double, hi double, r0 bigint, frac double")
    # One row per (column, quantile): a handful of rows, broadcast by construction.
    joined = long.join(F.broadcast(brackets), "column")
    below = joined.groupBy("column", "q").agg(
        F.count(F.when(F.col("value") < F.col("lo"), 1)).alias("below"),
        F.count(F.when((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")), 1)).alias("inside"),
    )
    inside = joined.filter((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
    counted = inside.groupBy("column", "q", "r0", "value").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("column", "q").orderBy("value"))
    ranked = counted.join(below, ["column", "q"]).withColumn("end", F.col("below") + upto)
    wanted = ranked.withColumn("rank", F.explode(F.array("r0", F.col("r0") + 1)))
    picked = wanted.filter((F.col("rank") < F.col("end")) & (F.col("rank") >= F.col("end") - F.col("n"))).select(
        "column", "q", "rank", "value", "r0").collect()
    checks = {(r.column, r.q): (r.below, r.inside) for r in below.collect()}
    values: dict[tuple, dict] = {}
    for r in picked:
        values.setdefault((r.column, r.q), {})[r.rank - r.r0] = r.value
    fallback = set()
    for c, i, lo, hi, r0, frac in rows:
        b, k = checks.get((c, i), (0, 0))
        got = values.get((c, i), {})
        need_next = frac > 0
        if b > r0 or 0 not in got or (need_next and 1 not in got):
            fallback.add(c)
            continue
        v0 = got[0]
        out[c][probs[i]] = v0 + frac * (got[1] - v0) if need_next else v0
    for c in fallback:
        row = df.agg(F.percentile(F.when(~is_missing(F.col(c)), F.col(c)), F.array(*[F.lit(p) for p in probs]))
                     .alias("q")).first()
        for p, v in zip(probs, row.q or [None] * len(probs)):
            out[c][p] = v
    return out
