-- Candle table converged from candle_updates: last emitted message per key (DuckDB).
SELECT pair, open, high, low, close, volume, window_start_ms, window_end_ms, candle_seconds,
       count(*) OVER (PARTITION BY pair, window_start_ms, candle_seconds) AS n_messages
FROM candle_updates
QUALIFY row_number() OVER (
    PARTITION BY pair, window_start_ms, candle_seconds
    ORDER BY emitted_ms DESC, (topic = 'candles') DESC,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST) = 1
