-- Predictions of the last 24 hours.
WITH p AS (@upsert_predictions@)
SELECT * FROM p WHERE ts_ms > (SELECT max(ts_ms) FROM p) - 86400000
