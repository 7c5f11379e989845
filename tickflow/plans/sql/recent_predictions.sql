-- Ten most recent predictions.
SELECT CAST(row_number() OVER (ORDER BY ts_ms DESC, pair, model_name) AS INTEGER) AS rank,
       pair, ts_ms, model_name, predicted_price, predicted_ts_ms
FROM (@upsert_predictions@)
QUALIFY rank <= 10
