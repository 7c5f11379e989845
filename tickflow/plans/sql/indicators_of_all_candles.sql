-- Indicator table over the candles of both feeds.
WITH candles AS (SELECT * EXCLUDE (origin) FROM (@union_live_backfill@) WHERE candle_seconds = 60)
SELECT * FROM (@indicators_of_candles@)
