-- Prediction table: last write per key.
SELECT pair, ts_ms, model_name, predicted_price, model_version, predicted_ts_ms FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY pair, ts_ms, model_name ORDER BY written_ms DESC) = 1
