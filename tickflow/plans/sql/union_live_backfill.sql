-- Message candles and trade-built candles in one table; trades win per key.
WITH msg AS (SELECT pair, open, high, low, close, volume, window_start_ms, window_end_ms, candle_seconds,
                    'messages' AS origin FROM (@final_candles@)),
tr AS (SELECT *, 'trades' AS origin FROM (@ohlcv@)),
u AS (SELECT * FROM msg UNION ALL SELECT * FROM tr)
SELECT * FROM u
QUALIFY row_number() OVER (PARTITION BY pair, window_start_ms, candle_seconds ORDER BY origin = 'trades' DESC) = 1
