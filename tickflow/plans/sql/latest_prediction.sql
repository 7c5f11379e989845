-- Newest prediction of ORBXUSDT.
SELECT * FROM (@upsert_predictions@) WHERE pair = 'ORBXUSDT'
ORDER BY ts_ms DESC, model_name LIMIT 1
