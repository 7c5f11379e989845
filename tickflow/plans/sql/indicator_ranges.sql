-- Indicator range violations per rule.
WITH i AS (@technical_indicators@)
SELECT 'rsi_7' AS rule, count(*) FILTER (WHERE rsi_7 < 0 OR rsi_7 > 100) AS n FROM i UNION ALL
SELECT 'rsi_14', count(*) FILTER (WHERE rsi_14 < 0 OR rsi_14 > 100) FROM i UNION ALL
SELECT 'rsi_21', count(*) FILTER (WHERE rsi_21 < 0 OR rsi_21 > 100) FROM i UNION ALL
SELECT 'volume', count(*) FILTER (WHERE volume < 0) FROM i UNION ALL
SELECT 'band_order', count(*) FILTER (WHERE bb_lower > bb_middle OR bb_middle > bb_upper) FROM i
