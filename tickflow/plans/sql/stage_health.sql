-- Indicator rows, pairs and latest window start.
SELECT count(*) AS total_rows, count(DISTINCT pair) AS active_pairs, max(window_start_ms) AS latest_ms
FROM (@technical_indicators@)
