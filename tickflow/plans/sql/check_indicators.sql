-- Each indicator row against the indicator rules.
WITH i AS (@technical_indicators@),
r AS (SELECT pair, window_start_ms,
    coalesce(pair <> '', false) AS pair_nonempty,
    coalesce(NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND close > 0, false) AS close_pos,
    coalesce(NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')) AND volume >= 0, false) AS volume_nonneg,
    coalesce(window_start_ms >= 0, false) AS time_nonneg,
    (rsi_14 IS NULL OR (rsi_14 >= 0 AND rsi_14 <= 100)) AS rsi_range,
    (bb_upper IS NULL OR bb_upper > 0) AND (bb_middle IS NULL OR bb_middle > 0) AND (bb_lower IS NULL OR bb_lower > 0) AS bands_pos,
    (sma_7 IS NULL OR sma_7 > 0) AND (sma_14 IS NULL OR sma_14 > 0) AND (sma_21 IS NULL OR sma_21 > 0)
      AND (sma_50 IS NULL OR sma_50 > 0) AND (ema_7 IS NULL OR ema_7 > 0) AND (ema_14 IS NULL OR ema_14 > 0)
      AND (ema_21 IS NULL OR ema_21 > 0) AND (ema_50 IS NULL OR ema_50 > 0) AS averages_pos
  FROM i)
SELECT pair, window_start_ms, v AS violations, len(v) = 0 AS valid FROM (
  SELECT pair, window_start_ms,
    list_filter([CASE WHEN NOT pair_nonempty THEN 'pair_nonempty' END, CASE WHEN NOT close_pos THEN 'close_pos' END,
                 CASE WHEN NOT volume_nonneg THEN 'volume_nonneg' END, CASE WHEN NOT time_nonneg THEN 'time_nonneg' END,
                 CASE WHEN NOT rsi_range THEN 'rsi_range' END, CASE WHEN NOT bands_pos THEN 'bands_pos' END,
                 CASE WHEN NOT averages_pos THEN 'averages_pos' END], lambda x: x IS NOT NULL) AS v
  FROM r)
