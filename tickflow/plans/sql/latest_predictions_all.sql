-- Newest prediction of every pair.
SELECT * FROM (@upsert_predictions@)
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY ts_ms DESC, model_name) = 1
