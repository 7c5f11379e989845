"""Data-quality checks of candles, indicators and training frames.

Record rules become boolean expressions and an array of the names of the
rules a row breaks; counting reports are one aggregate over all columns
followed by an ``unpivot``, never one scan per column. Comparisons treat a
missing value (null or NaN) as failing every rule that reads it; Spark orders
NaN above every number, so NaN is tested explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.scalars import is_missing
from tickflow.operators.indicators import INDICATOR_COLUMNS
from tickflow.operators.quantiles import exact_quantiles


def _ok(c: Column, test: Column) -> Column:
    return ~is_missing(c) & test


def _failed(rules: list[tuple[str, Column]]) -> Column:
    """Names of the failed rules, in order."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules]))


def ohlcv_rules(strict: bool = False) -> list[tuple[str, Column]]:
    """OHLCV record rules; ``strict`` adds the ordering rules the validator
    documents but never applies."""
    o, h, lo, c, v, t = (F.col(x) for x in ("open", "high", "low", "close", "volume", "window_start_ms"))
    rules = [
        ("open_pos", _ok(o, o > 0)),
        ("high_pos", _ok(h, h > 0)),
        ("low_pos", _ok(lo, lo > 0)),
        ("close_pos", _ok(c, c > 0)),
        ("high_ge_open", _ok(h, _ok(o, h >= o))),
        ("low_le_open", _ok(lo, _ok(o, lo <= o))),
        ("volume_nonneg", _ok(v, v >= 0)),
        ("time_nonneg", t.isNotNull() & (t >= 0)),
    ]
    if strict:
        rules += [
            ("high_ge_low", _ok(h, _ok(lo, h >= lo))),
            ("high_ge_close", _ok(h, _ok(c, h >= c))),
            ("low_le_close", _ok(lo, _ok(c, lo <= c))),
        ]
    return rules


def check_ohlcv(candles: DataFrame) -> DataFrame:
    """Each candle with its failed effective and strict rules."""
    eff = _failed(ohlcv_rules(False))
    strict = _failed(ohlcv_rules(True))
    return candles.select(
        "pair", "window_start_ms", "candle_seconds",
        eff.alias("violations"), strict.alias("strict_violations"),
        (F.size(eff) == 0).alias("valid"),
    )


def indicator_rules(columns: list[str]) -> list[tuple[str, Column]]:
    """Indicator record rules; a null indicator passes."""
    def passes(name, test):
        return F.col(name).isNull() | test(F.col(name))

    def all_pass(names, test):
        cond = F.lit(True)
        for n in names:
            if n in columns:
                cond = cond & passes(n, test)
        return cond

    c, v, t = F.col("close"), F.col("volume"), F.col("window_start_ms")
    averages = [x for x in columns if x.startswith("sma_") or x.startswith("ema_")]
    return [
        ("pair_nonempty", F.col("pair").isNotNull() & (F.col("pair") != "")),
        ("close_pos", _ok(c, c > 0)),
        ("volume_nonneg", _ok(v, v >= 0)),
        ("time_nonneg", t.isNotNull() & (t >= 0)),
        ("rsi_range", all_pass(["rsi_14"], lambda x: (x >= 0) & (x <= 100))),
        ("bands_pos", all_pass(["bb_upper", "bb_middle", "bb_lower"], lambda x: x > 0)),
        ("averages_pos", all_pass(averages, lambda x: x > 0)),
    ]


def check_indicators(indicators: DataFrame) -> DataFrame:
    """Each indicator row with its failed rules."""
    failed = _failed(indicator_rules(indicators.columns))
    return indicators.select(
        "pair", "window_start_ms", failed.alias("violations"), (F.size(failed) == 0).alias("valid")
    )


def _long(df: DataFrame, ids: list[str], values: list[str], var: str, val: str) -> DataFrame:
    return df.unpivot(ids, values, var, val)


PRICE_COLUMNS = ["open", "high", "low", "close"]


def price_ranges(candles: DataFrame, columns: list[str] = PRICE_COLUMNS,
                 min_value: float = 0.0, max_value: float = 1e9) -> DataFrame:
    """Per column: values below min (errors) and above max (warnings).

    ``invalid_rows`` sums the below-min counts over all columns (violations,
    not rows), so ``valid_rows`` may be negative.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in columns:
        x = F.col(c)
        aggs.append(F.count(F.when(~is_missing(x) & (x < min_value), 1)).alias(f"{c}__below"))
        aggs.append(F.count(F.when(~is_missing(x) & (x > max_value), 1)).alias(f"{c}__above"))
    g = candles.agg(*aggs)
    invalid = sum((F.col(f"{c}__below") for c in columns), F.lit(0))
    g = g.withColumn("invalid_rows", invalid.cast("bigint"))
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__below").alias("below_min"),
                 F.col(f"{c}__above").alias("above_max"))
        for c in columns
    ]
    out = g.select("total_rows", "invalid_rows", F.explode(F.array(*rows)).alias("r"))
    return out.select(
        "r.column", "r.below_min", "r.above_max", "total_rows", "invalid_rows",
        (F.col("total_rows") - F.col("invalid_rows")).alias("valid_rows"),
    )


def indicator_ranges(indicators: DataFrame) -> DataFrame:
    """Rows violating each indicator range rule whose columns exist."""
    cols = set(indicators.columns)
    rules: list[tuple[str, Column]] = []
    for r in ("rsi_7", "rsi_14", "rsi_21"):
        if r in cols:
            x = F.col(r)
            rules.append((r, (x < 0) | (x > 100)))
    if "volume" in cols:
        rules.append(("volume", F.col("volume") < 0))
    if {"bb_lower", "bb_middle", "bb_upper"} <= cols:
        lo, mid, up = F.col("bb_lower"), F.col("bb_middle"), F.col("bb_upper")
        rules.append(("band_order", (lo > mid) | (mid > up)))
    if not rules:
        return indicators.sparkSession.createDataFrame([], "rule string, n bigint")
    aggs = [F.count(F.when(F.coalesce(cond, F.lit(False)), 1)).alias(name) for name, cond in rules]
    g = indicators.agg(*aggs)
    return _long(g, [], [name for name, _ in rules], "rule", "n")


OUTLIER_COLUMNS = ["open", "high", "low", "close", "volume", "rsi_14"]
IQR_K = 1.5


def _clean(c: str) -> Column:
    return F.when(~is_missing(F.col(c)), F.col(c))


def iqr_bounds(df: DataFrame, columns: list[str] = OUTLIER_COLUMNS, k: float = IQR_K,
               approx_accuracy: int | None = None) -> DataFrame:
    """Per column: n, Q1, Q3 and the outlier bounds.

    Exact quantiles use linear interpolation at position q * (n - 1) and are
    computed without holding a column in one task (``exact_quantiles``); with
    ``approx_accuracy`` they come from ``percentile_approx`` alone (rank error
    about n / accuracy) in one aggregate.
    """
    spark = df.sparkSession
    if approx_accuracy:
        aggs = []
        for c in columns:
            x = _clean(c)
            q = F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.75)), approx_accuracy)
            aggs.append(F.struct(F.lit(c).alias("column"), F.count(x).alias("n"),
                                 q[0].cast("double").alias("q1"), q[1].cast("double").alias("q3")).alias(c))
        g = df.agg(*aggs)
        out = g.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("b")).select("b.*")
    else:
        exact = exact_quantiles(df, columns, [0.25, 0.75])
        out = spark.createDataFrame(
            [(c, int(exact[c]["n"]), exact[c].get(0.25), exact[c].get(0.75)) for c in columns],
            "column string, n bigint, q1 double, q3 double",
        )
    iqr = F.col("q3") - F.col("q1")
    return out.select(
        "column", "n", "q1", "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def outlier_flags(df: DataFrame, bounds: DataFrame, columns: list[str] = OUTLIER_COLUMNS,
                  keep: list[str] | None = None) -> DataFrame:
    """A boolean ``<column>_outlier`` per column: outside [lower, upper].

    The bounds are one row per column, so the pivoted one-row table is
    broadcast to every partition.
    """
    wide = bounds.groupBy().pivot("column", columns).agg(
        F.first(F.struct("lower", "upper"))
    )
    wide = wide.select(*[F.col(f"`{c}`").alias(f"_b_{c}") for c in columns]).withColumn("_one", F.lit(1))
    rows = df.withColumn("_one", F.lit(1)).join(F.broadcast(wide), "_one")
    flags = {}
    for c in columns:
        x = F.col(c)
        b = F.col(f"_b_{c}")
        flags[f"{c}_outlier"] = F.coalesce(~is_missing(x) & ((x < b["lower"]) | (x > b["upper"])), F.lit(False))
    keep = keep if keep is not None else df.columns
    return rows.select(*keep, *[v.alias(k) for k, v in flags.items()])


def outliers_iqr(df: DataFrame, columns: list[str] = OUTLIER_COLUMNS) -> DataFrame:
    """Outlier flags per row of the indicator table."""
    flagged = outlier_flags(df, iqr_bounds(df, columns), columns, keep=["pair", "window_start_ms"])
    return flagged


def remove_outliers(df: DataFrame, columns: list[str] = OUTLIER_COLUMNS) -> DataFrame:
    """Rows whose flags are all false, unchanged."""
    flagged = outlier_flags(df, iqr_bounds(df, columns), columns)
    any_flag = F.lit(False)
    for c in columns:
        any_flag = any_flag | F.col(f"{c}_outlier")
    return flagged.filter(~any_flag).select(*df.columns)


OUTLIER_WARN_SHARE = 0.05


def removal_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after outlier removal, the removed share and whether it
    exceeds the warning level (5 %)."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before")).withColumn("_one", F.lit(1))
    a = after.agg(F.count(F.lit(1)).alias("rows_after")).withColumn("_one", F.lit(1))
    r = b.join(a, "_one").drop("_one")
    share = F.try_divide((F.col("rows_before") - F.col("rows_after")).cast("double"), F.col("rows_before"))
    return r.select("rows_before", "rows_after", share.alias("removed_share"),
                    (share > OUTLIER_WARN_SHARE).alias("warn"))


def quality_report(df: DataFrame, outlier_columns: list[str] = OUTLIER_COLUMNS) -> DataFrame:
    """Long (column, metric, value) report: totals, complete rows, non-zero
    null counts per column and non-zero outlier counts per outlier column.
    The range-violation section is always empty."""
    cols = df.columns
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def missing(c):
        return is_missing(F.col(c)) if c in numeric else F.col(c).isNull()

    any_missing = F.lit(False)
    for c in cols:
        any_missing = any_missing | missing(c)
    aggs = [F.count(F.lit(1)).alias("total_rows"), F.count(F.when(~any_missing, 1)).alias("complete_rows")]
    aggs += [F.count(F.when(missing(c), 1)).alias(f"{c}__nulls") for c in cols]
    counts = df.agg(*aggs)
    long = counts.select(F.explode(F.array(
        F.struct(F.lit("*").alias("column"), F.lit("total_rows").alias("metric"), F.col("total_rows").alias("value")),
        F.struct(F.lit("*").alias("column"), F.lit("complete_rows").alias("metric"), F.col("complete_rows").alias("value")),
        *[F.struct(F.lit(c).alias("column"), F.lit("nulls").alias("metric"), F.col(f"{c}__nulls").alias("value"))
          for c in cols],
    )).alias("r")).select("r.*")
    flags = outlier_flags(df, iqr_bounds(df, outlier_columns), outlier_columns, keep=[])
    outl = flags.agg(*[F.count(F.when(F.col(f"{c}_outlier"), 1)).alias(c) for c in outlier_columns])
    outl_long = outl.unpivot([], outlier_columns, "column", "value").select(
        "column", F.lit("outliers").alias("metric"), "value"
    )
    both = long.unionByName(outl_long)
    return both.filter((F.col("column") == "*") | (F.col("value") != 0)).select(
        "column", "metric", F.col("value").cast("bigint").alias("value")
    )


def schema_validation(checked: DataFrame, max_messages: int = 10) -> DataFrame:
    """Counts of all rows and of invalid rows (effective rules), and the first
    messages 'pair@window_start_ms: rule' by pair then window start."""
    counts = checked.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_rows"),
    ).withColumn("_one", F.lit(1))
    first = (
        checked.filter(~F.col("valid"))
        .orderBy("pair", "window_start_ms")
        .limit(max_messages)
        .select(F.struct("pair", "window_start_ms", F.col("violations")[0].alias("rule")).alias("m"))
        .agg(F.sort_array(F.collect_list("m")).alias("ms"))
        .withColumn("_one", F.lit(1))
    )
    msgs = F.transform(
        F.coalesce(F.col("ms"), F.array()),
        lambda m: F.concat(m["pair"], F.lit("@"), m["window_start_ms"].cast("string"), F.lit(": "), m["rule"]),
    )
    return counts.join(first, "_one", "left").select("total_rows", "invalid_rows", msgs.alias("first_errors"))


def feature_completeness(indicators: DataFrame, features: list[str] = INDICATOR_COLUMNS) -> DataFrame:
    """Per feature: total rows, non-null rows and percent complete."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [F.count(F.col(c)).alias(c) for c in features]
    g = indicators.agg(*aggs)
    long = g.unpivot(["_total"], features, "feature", "non_null")
    return long.select(
        "feature", F.col("_total").alias("total"), "non_null",
        (F.lit(100.0) * F.col("non_null") / F.col("_total")).alias("pct"),
    )
