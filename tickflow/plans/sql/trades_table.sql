-- Trades keyed (pair, timestamp_ms): the last written trade wins.
WITH t AS (@clean_trades@)
SELECT pair, timestamp_ms, price, quantity, is_buyer_maker,
       count(*) OVER (PARTITION BY pair, timestamp_ms) AS n_collapsed
FROM t
QUALIFY row_number() OVER (PARTITION BY pair, timestamp_ms
    ORDER BY received_ms DESC, agg_id DESC NULLS LAST, price DESC, quantity DESC,
             is_buyer_maker DESC NULLS LAST) = 1
