-- Row counts, distinct keys and freshness of every stage table.
SELECT 'trades' AS stage, count(*) AS n_rows, count(DISTINCT pair) AS n_keys, max(timestamp_ms) AS latest_ms FROM (@clean_trades@)
UNION ALL SELECT 'candles', count(*), count(DISTINCT pair), max(window_start_ms) FROM (@ohlcv@)
UNION ALL SELECT 'indicators', count(*), count(DISTINCT pair), max(window_start_ms) FROM (@technical_indicators@)
UNION ALL SELECT 'social', count(*), count(DISTINCT coin), max(time_ms) FROM (@social_ingest@)
UNION ALL SELECT 'news', count(*), CAST(NULL AS BIGINT), max(timestamp_ms) FROM (@news_ingest@)
UNION ALL SELECT 'predictions', count(*), count(DISTINCT pair), max(ts_ms) FROM (@upsert_predictions@)
