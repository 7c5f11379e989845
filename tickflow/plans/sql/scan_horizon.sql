-- One pair's indicator rows of the last 30 days.
WITH i AS (@indicators_of_all_candles@)
SELECT * FROM i WHERE pair = 'ORBXUSDT' AND window_start_ms > (SELECT max(window_start_ms) FROM i) - 30 * CAST(86400000 AS BIGINT)
ORDER BY window_start_ms
