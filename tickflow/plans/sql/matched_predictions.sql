-- Predictions with finite prices joined to realised and base closes.
WITH p AS (SELECT * FROM (@upsert_predictions@) WHERE (CAST(predicted_price AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf'))),
c AS (@ohlcv@)
SELECT p.pair, p.ts_ms, p.model_name, p.predicted_ts_ms, p.predicted_price AS pred,
       r.close AS realised, b.close AS base
FROM p JOIN c r ON r.pair = p.pair AND r.window_end_ms = p.predicted_ts_ms
       JOIN c b ON b.pair = p.pair AND b.window_end_ms = p.ts_ms
