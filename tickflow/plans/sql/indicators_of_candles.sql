-- Indicators of the relation candles: each row's last min(100, rows so far) candles
-- as lists, indicators by list reductions.
WITH w AS (
    SELECT *,
        coalesce(high, 'NaN'::DOUBLE) AS h_, coalesce(low, 'NaN'::DOUBLE) AS l_,
        coalesce(close, 'NaN'::DOUBLE) AS c_, coalesce(volume, 'NaN'::DOUBLE) AS v_,
        row_number() OVER p AS rn
    FROM candles
    WINDOW p AS (PARTITION BY pair ORDER BY window_start_ms)
),
lists AS (
    SELECT *,
        least(rn, 100) AS n,
        list(c_) OVER last100 AS cs,
        list(h_) OVER last100 AS hs,
        list(l_) OVER last100 AS ls,
        list(v_) OVER last100 AS vs,
        max(h_) OVER last14 AS hh14,
        min(l_) OVER last14 AS ll14,
        max(CAST((CAST(h_ AS VARCHAR) IN ('nan', '-nan')) OR (CAST(l_ AS VARCHAR) IN ('nan', '-nan')) AS INT)) OVER last14 AS gaps14
    FROM w
    WINDOW last100 AS (PARTITION BY pair ORDER BY window_start_ms ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
           last14 AS (PARTITION BY pair ORDER BY window_start_ms ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
stoch_raw AS (
    SELECT *,
        CASE WHEN gaps14 > 0 OR (CAST(c_ AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE
             WHEN hh14 = ll14 THEN 0.0
             ELSE 100.0 * (c_ - ll14) / (hh14 - ll14) END AS raw
    FROM lists
),
stoch_k AS (
    SELECT *, avg(raw) OVER (PARTITION BY pair ORDER BY window_start_ms ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS k_line
    FROM stoch_raw
),
series AS (
    SELECT *,
        list_transform(list_slice(cs, 2, n), lambda x, i: x - cs[i]) AS diffs,
        list_transform(generate_series(1, n), lambda i:
            CASE WHEN i = 1 THEN hs[1] - ls[1]
                 WHEN (CAST(hs[i] AS VARCHAR) IN ('nan', '-nan')) OR (CAST(ls[i] AS VARCHAR) IN ('nan', '-nan')) OR (CAST(cs[i - 1] AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE
                 ELSE greatest(hs[i] - ls[i], abs(hs[i] - cs[i - 1]), abs(ls[i] - cs[i - 1])) END) AS trs,
        list_transform(generate_series(26, n), lambda i:
            list_reduce(list_slice(cs, 13, i), lambda e, x: e + (2.0 / 13.0) * (x - e), list_avg(list_slice(cs, 1, 12)))
            - list_reduce(list_slice(cs, 27, i), lambda e, x: e + (2.0 / 27.0) * (x - e), list_avg(list_slice(cs, 1, 26)))
        ) AS macds
    FROM stoch_k
),
gl AS (
    SELECT *,
        list_transform(diffs, lambda d: CASE WHEN (CAST(d AS VARCHAR) IN ('nan', '-nan')) THEN d ELSE greatest(d, 0.0) END) AS gains,
        list_transform(diffs, lambda d: CASE WHEN (CAST(d AS VARCHAR) IN ('nan', '-nan')) THEN d ELSE greatest(-d, 0.0) END) AS losses
    FROM series
),
ind AS (
    SELECT *,
        CASE WHEN n >= 7 THEN list_avg(list_slice(cs, n - 6, n)) END AS sma_7,
        CASE WHEN n >= 14 THEN list_avg(list_slice(cs, n - 13, n)) END AS sma_14,
        CASE WHEN n >= 21 THEN list_avg(list_slice(cs, n - 20, n)) END AS sma_21,
        CASE WHEN n >= 50 THEN list_avg(list_slice(cs, n - 49, n)) END AS sma_50,
        CASE WHEN n >= 7 THEN list_reduce(list_slice(cs, 8, n), lambda e, x: e + (2.0 / 8.0) * (x - e), list_avg(list_slice(cs, 1, 7))) END AS ema_7,
        CASE WHEN n >= 14 THEN list_reduce(list_slice(cs, 15, n), lambda e, x: e + (2.0 / 15.0) * (x - e), list_avg(list_slice(cs, 1, 14))) END AS ema_14,
        CASE WHEN n >= 21 THEN list_reduce(list_slice(cs, 22, n), lambda e, x: e + (2.0 / 22.0) * (x - e), list_avg(list_slice(cs, 1, 21))) END AS ema_21,
        CASE WHEN n >= 50 THEN list_reduce(list_slice(cs, 51, n), lambda e, x: e + (2.0 / 51.0) * (x - e), list_avg(list_slice(cs, 1, 50))) END AS ema_50,
        CASE WHEN n >= 8 THEN list_reduce(list_slice(gains, 8, n), lambda g, x: (g * 6 + x) / 7, list_avg(list_slice(gains, 1, 7))) END AS g7,
        CASE WHEN n >= 8 THEN list_reduce(list_slice(losses, 8, n), lambda g, x: (g * 6 + x) / 7, list_avg(list_slice(losses, 1, 7))) END AS l7,
        CASE WHEN n >= 15 THEN list_reduce(list_slice(gains, 15, n), lambda g, x: (g * 13 + x) / 14, list_avg(list_slice(gains, 1, 14))) END AS g14,
        CASE WHEN n >= 15 THEN list_reduce(list_slice(losses, 15, n), lambda g, x: (g * 13 + x) / 14, list_avg(list_slice(losses, 1, 14))) END AS l14,
        CASE WHEN n >= 22 THEN list_reduce(list_slice(gains, 22, n), lambda g, x: (g * 20 + x) / 21, list_avg(list_slice(gains, 1, 21))) END AS g21,
        CASE WHEN n >= 22 THEN list_reduce(list_slice(losses, 22, n), lambda g, x: (g * 20 + x) / 21, list_avg(list_slice(losses, 1, 21))) END AS l21,
        CASE WHEN n >= 26 THEN macds[len(macds)] END AS macd_,
        CASE WHEN n >= 34 THEN list_reduce(list_slice(macds, 10, len(macds)), lambda e, x: e + 0.2 * (x - e), list_avg(list_slice(macds, 1, 9))) END AS sig_,
        CASE WHEN n >= 20 THEN list_avg(list_slice(cs, n - 19, n)) END AS bb_mid_,
        CASE WHEN n >= 20 THEN list_aggregate(list_slice(cs, n - 19, n), 'stddev_pop') END AS bb_sd_,
        CASE WHEN n >= 16 THEN k_line END AS stoch_k_,
        CASE WHEN n >= 18 THEN avg(k_line) OVER (PARTITION BY pair ORDER BY window_start_ms ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stoch_d_,
        CASE WHEN n >= 14 THEN list_reduce(list_slice(trs, 15, n), lambda a, x: (a * 13 + x) / 14, list_avg(list_slice(trs, 1, 14))) END AS atr_,
        vs[1] + list_sum(list_transform(generate_series(2, n), lambda i:
            CASE WHEN (CAST(cs[i] AS VARCHAR) IN ('nan', '-nan')) OR (CAST(cs[i - 1] AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE sign(cs[i] - cs[i - 1]) * vs[i] END)) AS obv_
    FROM gl
),
out AS (
    SELECT pair, open, high, low, close, volume, window_start_ms, window_end_ms, candle_seconds, n,
        sma_7, sma_14, sma_21, sma_50, ema_7, ema_14, ema_21, ema_50,
        CASE WHEN g7 + l7 <> 0 THEN 100 * g7 / (g7 + l7) END AS rsi_7,
        CASE WHEN g14 + l14 <> 0 THEN 100 * g14 / (g14 + l14) END AS rsi_14,
        CASE WHEN g21 + l21 <> 0 THEN 100 * g21 / (g21 + l21) END AS rsi_21,
        macd_ AS macd, sig_ AS macd_signal, macd_ - sig_ AS macd_hist,
        bb_mid_ + 2 * bb_sd_ AS bb_upper, bb_mid_ AS bb_middle, bb_mid_ - 2 * bb_sd_ AS bb_lower,
        stoch_k_ AS stoch_k, stoch_d_ AS stoch_d, atr_ AS atr_14, obv_ AS obv
    FROM ind
)
SELECT pair, open, high, low, close, volume, window_start_ms, window_end_ms, candle_seconds,
    sma_7, sma_14, sma_21, sma_50, ema_7, ema_14, ema_21, ema_50, rsi_7, rsi_14, rsi_21,
    macd, macd_signal, macd_hist, bb_upper, bb_middle, bb_lower, stoch_k, stoch_d, atr_14, obv
FROM (
    SELECT * REPLACE (
        CASE WHEN n >= 2 AND (CAST(sma_7 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN sma_7 END AS sma_7,
        CASE WHEN n >= 2 AND (CAST(sma_14 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN sma_14 END AS sma_14,
        CASE WHEN n >= 2 AND (CAST(sma_21 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN sma_21 END AS sma_21,
        CASE WHEN n >= 2 AND (CAST(sma_50 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN sma_50 END AS sma_50,
        CASE WHEN n >= 2 AND (CAST(ema_7 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN ema_7 END AS ema_7,
        CASE WHEN n >= 2 AND (CAST(ema_14 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN ema_14 END AS ema_14,
        CASE WHEN n >= 2 AND (CAST(ema_21 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN ema_21 END AS ema_21,
        CASE WHEN n >= 2 AND (CAST(ema_50 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN ema_50 END AS ema_50,
        CASE WHEN n >= 2 AND (CAST(rsi_7 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN rsi_7 END AS rsi_7,
        CASE WHEN n >= 2 AND (CAST(rsi_14 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN rsi_14 END AS rsi_14,
        CASE WHEN n >= 2 AND (CAST(rsi_21 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN rsi_21 END AS rsi_21,
        CASE WHEN n >= 2 AND (CAST(macd AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN macd END AS macd,
        CASE WHEN n >= 2 AND (CAST(macd_signal AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN macd_signal END AS macd_signal,
        CASE WHEN n >= 2 AND (CAST(macd_hist AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN macd_hist END AS macd_hist,
        CASE WHEN n >= 2 AND (CAST(bb_upper AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN bb_upper END AS bb_upper,
        CASE WHEN n >= 2 AND (CAST(bb_middle AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN bb_middle END AS bb_middle,
        CASE WHEN n >= 2 AND (CAST(bb_lower AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN bb_lower END AS bb_lower,
        CASE WHEN n >= 2 AND (CAST(stoch_k AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN stoch_k END AS stoch_k,
        CASE WHEN n >= 2 AND (CAST(stoch_d AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN stoch_d END AS stoch_d,
        CASE WHEN n >= 2 AND (CAST(atr_14 AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN atr_14 END AS atr_14,
        CASE WHEN n >= 2 AND (CAST(obv AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) THEN obv END AS obv)
    FROM out
)
