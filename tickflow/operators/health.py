"""Pipeline health numbers, end-to-end stage checks and status thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.indicators import INDICATOR_COLUMNS

HOUR_MS = 3_600_000

# Operating thresholds of the health panel.
MIN_RECORDS_PER_HOUR = 60
MIN_ACTIVE_PAIRS = 1
MIN_COMPLETENESS_PCT = 95.0
MAX_LATENCY_MIN = 5.0


def stage_health(indicators: DataFrame) -> DataFrame:
    """Indicator row count, distinct pairs and the latest window start."""
    return indicators.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("pair").alias("active_pairs"),
        F.max("window_start_ms").alias("latest_ms"),
    )


def _with_now(df: DataFrame, now_ms: int | None, column: str) -> DataFrame:
    if now_ms is not None:
        return df.withColumn("_now", F.lit(now_ms).cast("bigint"))
    one = df.agg(F.max(column).alias("_now")).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")


def volume_per_pair(indicators: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Rows per pair overall and in the last hour before now, most first."""
    rows = _with_now(indicators.select("pair", "window_start_ms"), now_ms, "window_start_ms")
    recent = F.col("window_start_ms") > F.col("_now") - F.lit(HOUR_MS)
    return rows.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(recent, 1)).alias("n_last_hour"),
    ).orderBy(F.col("n_rows").desc(), "pair")


def stage_row(df: DataFrame, stage: str, key: str | None, time_col: str) -> DataFrame:
    """One check row: rows, distinct keys (null without a key), latest time."""
    n_keys = F.count_distinct(key) if key else F.lit(None).cast("bigint")
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("n_rows"),
        n_keys.alias("n_keys"),
        F.max(time_col).cast("bigint").alias("latest_ms"),
    )


def stage_checks(stages: list[tuple[str, DataFrame, str | None, str]]) -> DataFrame:
    """Union of one check row per (stage, table, key column, time column)."""
    rows = [stage_row(df, name, key, t) for name, df, key, t in stages]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def health_status(indicators: DataFrame, now_ms: int | None = None,
                  features: list[str] = INDICATOR_COLUMNS) -> DataFrame:
    """Health checks with their values and 'ok' / 'alert' status."""
    rows = _with_now(indicators, now_ms, "window_end_ms")
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    g = rows.agg(
        F.count(F.when(F.col("window_start_ms") > F.col("_now") - F.lit(HOUR_MS), 1)).alias("records_per_hour"),
        F.count_distinct("pair").alias("active_pairs"),
        (F.lit(100.0) * F.try_divide(F.count(F.when(complete, 1)), F.count(F.lit(1)))).alias("completeness"),
        F.try_divide((F.first("_now") - F.max("window_end_ms")).cast("double"), F.lit(60_000.0)).alias("latency_min"),
    )
    checks = F.array(
        F.struct(F.lit("records_per_hour").alias("check"), F.col("records_per_hour").cast("double").alias("value"),
                 (F.col("records_per_hour") > MIN_RECORDS_PER_HOUR).alias("ok")),
        F.struct(F.lit("active_pairs").alias("check"), F.col("active_pairs").cast("double").alias("value"),
                 (F.col("active_pairs") >= MIN_ACTIVE_PAIRS).alias("ok")),
        F.struct(F.lit("completeness").alias("check"), F.col("completeness").alias("value"),
                 (F.col("completeness") > MIN_COMPLETENESS_PCT).alias("ok")),
        F.struct(F.lit("latency_min").alias("check"), F.col("latency_min").alias("value"),
                 (F.col("latency_min") < MAX_LATENCY_MIN).alias("ok")),
    )
    out = g.select(F.explode(checks).alias("c")).select("c.*")
    return out.select(
        "check", "value",
        F.when(F.coalesce(F.col("ok"), F.lit(False)), "ok").otherwise("alert").alias("status"),
    )
