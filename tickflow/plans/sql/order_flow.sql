-- Buying and selling volume and price moves per pair and minute.
WITH t AS (SELECT *, timestamp_ms // 60000 * 60000 AS window_start_ms FROM (@ingest_trades@)),
m AS (SELECT *, lag(price) OVER (PARTITION BY pair, window_start_ms
                                 ORDER BY timestamp_ms, agg_id NULLS FIRST, received_ms, price) AS before FROM t),
g AS (SELECT pair, window_start_ms, count(*) AS n_trades,
          coalesce(sum(quantity) FILTER (WHERE NOT is_buyer_maker), 0) AS buy_volume,
          coalesce(sum(quantity) FILTER (WHERE is_buyer_maker), 0) AS sell_volume,
          count(*) FILTER (WHERE price > before) AS upticks, count(*) FILTER (WHERE price < before) AS downticks
      FROM m GROUP BY pair, window_start_ms)
SELECT pair, window_start_ms, n_trades, buy_volume, sell_volume,
       CASE WHEN buy_volume + sell_volume > 0 THEN buy_volume / (buy_volume + sell_volume) END AS buy_share,
       upticks, downticks FROM g
