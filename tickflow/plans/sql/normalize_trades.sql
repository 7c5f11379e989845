-- Every raw trade message in the trade service's message shape.
SELECT
    coalesce(symbol, '') AS product_id,
    CASE WHEN price IS NULL OR regexp_replace(price, '^\s+|\s+$', '', 'g') = '' THEN 0.0
         WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN quantity IS NULL OR regexp_replace(quantity, '^\s+|\s+$', '', 'g') = '' THEN 0.0
         WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity,
    strftime(epoch_ms(coalesce(trade_ms, 0)), '%Y-%m-%dT%H:%M:%S')
        || CASE WHEN coalesce(trade_ms, 0) % 1000 <> 0
                THEN '.' || lpad(CAST(coalesce(trade_ms, 0) % 1000 AS VARCHAR), 3, '0') || '000' ELSE '' END
        || 'Z' AS timestamp,
    coalesce(trade_ms, 0) AS timestamp_ms,
    agg_id AS trade_id,
    buyer_maker AS is_buyer_maker,
    received_ms
FROM trade_feed
