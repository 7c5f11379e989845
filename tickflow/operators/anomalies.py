"""Minutes that stand far out from the same pair's last 24 hours: crashes, jumps, unusual volume."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.keys import previous_value
from tickflow.session import ship_package

DAY_MS = 86_400_000
#: Makes the median distance from the median comparable to a standard deviation.
TO_DEVIATION = 1.4826


def _median(ordered: list[float]) -> float:
    half = len(ordered) // 2
    return ordered[half] if len(ordered) % 2 else (ordered[half - 1] + ordered[half]) / 2


def _median_distance(ordered: list[float], middle: float) -> float:
    """Median of the distances of ``ordered`` values from ``middle``.

    The nearer half of them lie side by side, so a binary search finds where it begins.
    """
    n, nearer = len(ordered), (len(ordered) + 1) // 2
    low, high = 0, n - nearer
    while low < high:
        at = (low + high) // 2
        if middle - ordered[at] > ordered[at + nearer] - middle:
            low = at + 1
        else:
            high = at
    end = low + nearer
    distance = max(middle - ordered[low], ordered[end - 1] - middle)
    if n % 2:
        return distance
    following = [middle - ordered[low - 1]] * (low > 0) + [x - middle for x in ordered[end : end + 1]]
    return (distance + min(following)) / 2


def robust_scores(times: np.ndarray, values: np.ndarray, of: np.ndarray, span: int, fewest: int) -> np.ndarray:
    """How many robust deviations the values at the places ``of`` lie from the median of their past.

    The past of a value are those up to ``span`` before it in ``times``, which ascend like
    ``of``. NaN where it has fewer than ``fewest`` values, or no spread. NaN values are
    skipped. The past is kept in order from one value to the next, and not sorted for each.
    """
    scores = np.full(len(of), np.nan)
    known = ~np.isnan(values)
    at, past = times[known], values[known].tolist()
    starts, ends = np.searchsorted(at, times[of] - span).tolist(), np.searchsorted(at, times[of]).tolist()
    ordered: list[float] = []
    first = last = 0
    for i, (start, end) in enumerate(zip(starts, ends)):
        for x in past[last:end]:
            insort(ordered, x)
        for x in past[first:start]:
            del ordered[bisect_left(ordered, x)]
        first, last = start, end
        if end - start >= fewest:
            middle = _median(ordered)
            spread = _median_distance(ordered, middle)
            if spread > 0:
                scores[i] = (values[of[i]] - middle) / (TO_DEVIATION * spread)
    return scores


def market_anomalies(candles: DataFrame, least: float = 6.0, fewest: int = 30) -> DataFrame:
    """Candles whose price change, or volume upwards, is more than ``least`` robust deviations out.

    Rows (pair, window_start_ms, close, volume, change, change_score, volume_score). Volumes
    are compared by their logarithm. A score is null if the last 24 hours have fewer than
    ``fewest`` values or no spread. A pair is worked on day by day, each with the day before it.
    """
    ship_package(candles.sparkSession)
    rows = previous_value(candles.select("pair", "window_start_ms", "close", "volume"), "pair", "window_start_ms", "close", DAY_MS, "before")
    rows = rows.withColumn("change", F.try_divide("close", "before") - 1).withColumn("size", F.ln("volume")).drop("before", "_has_prev")
    day = F.floor(F.col("window_start_ms") / DAY_MS)
    days = rows.withColumn("own", day).withColumn("day", F.explode(F.array(day, day + 1)))

    def score(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("window_start_ms")
        of = np.flatnonzero(group["own"] == group["day"])
        times = group["window_start_ms"].to_numpy()
        found = group.iloc[of][["pair", "window_start_ms", "close", "volume", "change"]]
        for name, column in (("change_score", "change"), ("volume_score", "size")):
            found[name] = robust_scores(times, group[column].to_numpy(float), of, DAY_MS, fewest)
        return found[(found["change_score"].abs() > least) | (found["volume_score"] > least)]

    schema = "pair string, window_start_ms bigint, close double, volume double, change double, change_score double, volume_score double"
    scored = days.groupBy("pair", "day").applyInPandas(score, schema)
    return scored.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("change", "change_score", "volume_score")})
