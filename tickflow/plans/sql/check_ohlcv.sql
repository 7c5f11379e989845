-- Each final candle against the effective and strict OHLCV rules.
WITH c AS (@final_candles@),
r AS (SELECT pair, window_start_ms, candle_seconds,
    coalesce(NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND open > 0, false) AS open_pos,
    coalesce(NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND high > 0, false) AS high_pos,
    coalesce(NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND low > 0, false) AS low_pos,
    coalesce(NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND close > 0, false) AS close_pos,
    coalesce(NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND high >= open, false) AS high_ge_open,
    coalesce(NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND low <= open, false) AS low_le_open,
    coalesce(NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')) AND volume >= 0, false) AS volume_nonneg,
    coalesce(window_start_ms >= 0, false) AS time_nonneg,
    coalesce(NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND high >= low, false) AS high_ge_low,
    coalesce(NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND high >= close, false) AS high_ge_close,
    coalesce(NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND low <= close, false) AS low_le_close
  FROM c),
v AS (SELECT pair, window_start_ms, candle_seconds,
    list_filter([CASE WHEN NOT open_pos THEN 'open_pos' END, CASE WHEN NOT high_pos THEN 'high_pos' END,
                 CASE WHEN NOT low_pos THEN 'low_pos' END, CASE WHEN NOT close_pos THEN 'close_pos' END,
                 CASE WHEN NOT high_ge_open THEN 'high_ge_open' END, CASE WHEN NOT low_le_open THEN 'low_le_open' END,
                 CASE WHEN NOT volume_nonneg THEN 'volume_nonneg' END, CASE WHEN NOT time_nonneg THEN 'time_nonneg' END],
                lambda x: x IS NOT NULL) AS violations,
    list_filter([CASE WHEN NOT open_pos THEN 'open_pos' END, CASE WHEN NOT high_pos THEN 'high_pos' END,
                 CASE WHEN NOT low_pos THEN 'low_pos' END, CASE WHEN NOT close_pos THEN 'close_pos' END,
                 CASE WHEN NOT high_ge_open THEN 'high_ge_open' END, CASE WHEN NOT low_le_open THEN 'low_le_open' END,
                 CASE WHEN NOT volume_nonneg THEN 'volume_nonneg' END, CASE WHEN NOT time_nonneg THEN 'time_nonneg' END,
                 CASE WHEN NOT high_ge_low THEN 'high_ge_low' END, CASE WHEN NOT high_ge_close THEN 'high_ge_close' END,
                 CASE WHEN NOT low_le_close THEN 'low_le_close' END],
                lambda x: x IS NOT NULL) AS strict_violations
  FROM r)
SELECT *, len(violations) = 0 AS valid FROM v
