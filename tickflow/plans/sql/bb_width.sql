-- Bollinger band width per indicator row.
SELECT pair, window_start_ms, candle_seconds,
       CASE WHEN bb_middle <> 0 THEN (bb_upper - bb_lower) / bb_middle END AS bb_width
FROM (@technical_indicators@)
