"""Prediction table, its API reads, exports and evaluation.

The table is the prediction write log converged by primary key (pair, ts_ms,
model_name), last write winning. Reads use ``latest_by_key`` per pair, or a
top-k where the limit is the feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.scalars import is_finite
from tickflow.operators.drift import halves
from tickflow.operators.keys import first_by_key, latest_by_key, running_max, running_sum
from tickflow.schemas import PREDICTION_COLUMNS, PREDICTION_KEY

DAY_MS = 86_400_000
BAND_Z = 1.96


def model_name(pair, candle_seconds, horizon_seconds):
    """Registry name of a price model: ``{pair}_{candle_seconds}_{horizon}``."""
    return F.concat_ws("_", pair, F.lit(str(candle_seconds)), F.lit(str(horizon_seconds)))


def predicted_ts(window_start_ms, candle_seconds: int, horizon_seconds: int):
    """Time a prediction is for: window start + (candle + horizon) seconds."""
    return window_start_ms + F.lit((candle_seconds + horizon_seconds) * 1000)


# Longest pair argument the prediction API accepts, in UTF-8 bytes.
MAX_PAIR_BYTES = 20


def pair_check(pair):
    """(valid, reason) columns of the API's pair argument check: 'empty',
    'too_long' (over 20 UTF-8 bytes) or 'invalid_chars' (anything but Unicode
    letters and digits)."""
    reason = (
        F.when(F.length(pair) == 0, F.lit("empty"))
        .when(F.octet_length(pair) > MAX_PAIR_BYTES, F.lit("too_long"))
        .when(~pair.rlike(r"^[\p{L}\p{N}]+\z"), F.lit("invalid_chars"))
    )
    return [reason.isNull().alias("valid"), reason.alias("reason")]


def upsert_predictions(log: DataFrame) -> DataFrame:
    """Converge the write log by key; the largest written_ms wins."""
    rows = log.select(*PREDICTION_COLUMNS, "written_ms")
    return latest_by_key(rows, PREDICTION_KEY, ["written_ms"]).select(*PREDICTION_COLUMNS)


def latest_predictions_all(table: DataFrame) -> DataFrame:
    """Newest prediction of every pair (largest ts_ms, then smallest model_name)."""
    rows = table.select(*PREDICTION_COLUMNS)
    out = first_by_key(rows, ["pair"], [-F.col("ts_ms"), F.col("model_name")])
    return out.select(*PREDICTION_COLUMNS)


def latest_prediction(table: DataFrame, pair: str) -> DataFrame:
    """Newest prediction of one pair (exact match); no row when it has none."""
    rows = table.filter(F.col("pair") == pair)
    return rows.orderBy(F.col("ts_ms").desc(), F.col("model_name").asc()).limit(1).select(
        *PREDICTION_COLUMNS
    )


def recent_predictions(table: DataFrame, n: int = 10) -> DataFrame:
    """The n most recent predictions across pairs, ranked 1..n (a top-k report)."""
    order = [F.col("ts_ms").desc(), F.col("pair").asc(), F.col("model_name").asc()]
    top = table.orderBy(*order).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "pair", "ts_ms", "model_name", "predicted_price", "predicted_ts_ms")


def predictions_24h(table: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Predictions with ts_ms in the 24 h before now (default: newest ts_ms)."""
    if now_ms is None:
        one = table.agg(F.max("ts_ms").alias("_now")).withColumn("_one", F.lit(1))
        rows = table.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one")
    else:
        rows = table.withColumn("_now", F.lit(now_ms))
    return rows.filter(F.col("ts_ms") > F.col("_now") - F.lit(DAY_MS)).select(*PREDICTION_COLUMNS)


def matched_predictions(table: DataFrame, candles: DataFrame) -> DataFrame:
    """Predictions with a finite price joined to the realised close (candle
    ending at predicted_ts_ms) and the base close (candle ending at ts_ms)."""
    closes = candles.select("pair", "window_end_ms", "close")
    realised = closes.select(
        "pair", F.col("window_end_ms").alias("predicted_ts_ms"), F.col("close").alias("realised")
    )
    base = closes.select("pair", F.col("window_end_ms").alias("ts_ms"), F.col("close").alias("base"))
    preds = table.filter(is_finite(F.col("predicted_price")))
    return (
        preds.join(realised, ["pair", "predicted_ts_ms"])
        .join(base, ["pair", "ts_ms"])
        .select(
            "pair", "ts_ms", "model_name", "predicted_ts_ms",
            F.col("predicted_price").alias("pred"), "realised", "base",
        )
    )


def prediction_accuracy(matched: DataFrame) -> DataFrame:
    """Per model: n, RMSE in percent of the mean realised price, direction accuracy."""
    err2 = (F.col("pred") - F.col("realised")) ** 2
    same = F.signum(F.col("pred") - F.col("base")) == F.signum(F.col("realised") - F.col("base"))
    return matched.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.sqrt(F.avg(err2)) / F.avg("realised")).alias("rmse_pct"),
        F.avg(same.cast("double")).alias("direction_accuracy"),
    )


def prediction_band(table: DataFrame, z: float = BAND_Z) -> DataFrame:
    """Mean and population spread of the predictions for the same pair and
    target time, with a band of ``z`` spreads."""
    rows = table.filter(is_finite(F.col("predicted_price")))
    g = rows.groupBy("pair", "predicted_ts_ms").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.avg("predicted_price").alias("mean"),
        F.coalesce(F.stddev_pop("predicted_price"), F.lit(0.0)).alias("std"),
    )
    return g.select(
        "pair", "predicted_ts_ms", "n_members", "mean", "std",
        (F.col("mean") - F.lit(z) * F.col("std")).alias("lower"),
        (F.col("mean") + F.lit(z) * F.col("std")).alias("upper"),
    )


def realised_prices(table: DataFrame, candles: DataFrame) -> DataFrame:
    """Predictions with a finite price and the latest close known at the time they are for.

    Both sides are put in one sequence per pair, and the last candle is carried
    forward in day chunks, so no task holds a pair's whole history.
    """
    preds = table.filter(is_finite(F.col("predicted_price")))
    ends = candles.select("pair", F.col("window_end_ms").alias("predicted_ts_ms"),
                          F.struct("window_end_ms", "close").alias("_candle"))
    times = preds.select("pair", "predicted_ts_ms").distinct().withColumn("_asked", F.lit(1))
    both = times.unionByName(ends, allowMissingColumns=True).groupBy("pair", "predicted_ts_ms").agg(
        F.max("_asked").alias("_asked"), F.max("_candle").alias("_candle"))
    known = running_max(both, "pair", "predicted_ts_ms", "_candle", DAY_MS, "_known")
    known = known.filter("_asked = 1 and _known is not null")
    return preds.join(known.select("pair", "predicted_ts_ms", F.col("_known.close").alias("realised")),
                      ["pair", "predicted_ts_ms"])


def version_comparison(log: DataFrame, candles: DataFrame) -> DataFrame:
    """Errors of each two versions of a model on the predictions that both made.

    Of one version's writes for a prediction the last counts. ``t_stat`` is that of a
    paired test, positive if ``version_b`` is nearer to the price.
    """
    key = ["pair", "ts_ms", "model_name"]
    written = log.where(is_finite(F.col("predicted_price")) & F.col("model_version").isNotNull())
    last = latest_by_key(written.select(*key, "model_version", "predicted_price", "predicted_ts_ms", "written_ms"), [*key, "model_version"], ["written_ms"])
    error = F.abs(F.col("predicted_price") - F.col("realised"))
    # A prediction has few versions, so its pairs of them are few.
    versions = realised_prices(last, candles).groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(F.col("model_version").alias("v"), error.alias("e")))).alias("b"))
    first = versions.select("model_name", F.posexplode("b").alias("i", "a"), "b")
    pairs = first.select("model_name", "a", F.explode(F.slice("b", F.col("i") + 2, F.size("b"))).alias("b"))
    d, n = F.col("a.e") - F.col("b.e"), F.col("n")
    out = pairs.groupBy("model_name", F.col("a.v").alias("version_a"), F.col("b.v").alias("version_b")).agg(
        F.count("*").alias("n"), F.avg("a.e").alias("mae_a"), F.avg("b.e").alias("mae_b"), F.avg((d > 0).cast("double")).alias("b_closer"),
        F.avg(d).alias("_mean"), F.stddev_samp(d).alias("_s"))
    return out.withColumn("t_stat", F.when((n > 1) & (F.col("_s") > 0), F.col("_mean") / (F.col("_s") / F.sqrt(n)))).drop("_mean", "_s")


def conformal_intervals(realised: DataFrame) -> DataFrame:
    """A 90 % interval around each newer prediction from the same model's earlier errors.

    The earlier half of a pair's and model's predictions calibrates: the radius is
    the error that nine tenths of them don't exceed, with one more counted as
    exceeding; without enough of them it is null.
    """
    model = ["pair", "model_name"]
    error = F.abs(F.col("predicted_price") - F.col("realised"))
    tagged = halves(realised.withColumn("error", error), model, "ts_ms")
    earlier = tagged.filter(F.col("sample") == "reference")
    counted = earlier.groupBy(*model, "error").agg(F.count(F.lit(1)).alias("_n"))
    # Errors are ranked in chunks of like size.
    size = F.floor(F.log2(F.col("error") + F.lit(1e-300)) * 16)
    ranked = running_sum(counted, model, "error", "_n", size, "_upto")
    sizes = earlier.groupBy(*model).agg(F.count(F.lit(1)).alias("n_calibration"))
    rank = F.ceil(F.lit(9) * (F.col("n_calibration") + 1) / 10)
    radii = ranked.join(sizes, model).groupBy(*model, "n_calibration").agg(
        F.min(F.when(F.col("_upto") >= rank, F.col("error"))).alias("radius"))
    rows = tagged.filter(F.col("sample") == "current").join(radii, model, "left")
    price, radius = F.col("predicted_price"), F.col("radius")
    return rows.select(
        "pair", "ts_ms", "model_name", "predicted_price", "realised",
        F.coalesce("n_calibration", F.lit(0)).alias("n_calibration"), "radius",
        (price - radius).alias("lower"), (price + radius).alias("upper"), (F.col("error") <= radius).alias("covered"))
