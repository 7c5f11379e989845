-- Indicator table over the final 60-second candles.
WITH candles AS (
    SELECT * FROM (
        SELECT pair, open, high, low, close, volume, window_start_ms, window_end_ms, candle_seconds
        FROM candle_updates WHERE candle_seconds = 60
        QUALIFY row_number() OVER (
            PARTITION BY pair, window_start_ms, candle_seconds
            ORDER BY emitted_ms DESC, (topic = 'candles') DESC,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST) = 1
    )
)
SELECT * FROM (@indicators_of_candles@)
