-- Valid, de-duplicated trades of trade_feed (DuckDB).
WITH parsed AS (
    SELECT
        upper(regexp_replace(coalesce(symbol, ''), '^\s+|\s+$', '', 'g')) AS pair,
        agg_id,
        CASE
            WHEN price IS NULL OR regexp_replace(price, '^\s+|\s+$', '', 'g') = '' THEN 0.0
            WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE)
        END AS price,
        CASE
            WHEN quantity IS NULL OR regexp_replace(quantity, '^\s+|\s+$', '', 'g') = '' THEN 0.0
            WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE)
        END AS quantity,
        trade_ms AS timestamp_ms,
        buyer_maker AS is_buyer_maker,
        received_ms,
        source
    FROM trade_feed
),
valid AS (
    SELECT * FROM parsed
    WHERE pair <> '' AND timestamp_ms IS NOT NULL
      AND coalesce((CAST(price AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND price > 0, false)
      AND coalesce((CAST(quantity AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND quantity > 0, false)
),
kept AS (
    SELECT * FROM valid WHERE agg_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pair, agg_id ORDER BY received_ms, (source <> 'ws'), timestamp_ms, price, quantity,
                 is_buyer_maker IS NULL, is_buyer_maker) = 1
    UNION ALL
    SELECT * FROM valid WHERE agg_id IS NULL
)
SELECT
    pair, agg_id, price, quantity, timestamp_ms,
    strftime(epoch_ms(timestamp_ms), '%Y-%m-%dT%H:%M:%S')
        || CASE WHEN timestamp_ms % 1000 <> 0
                THEN '.' || lpad(CAST(timestamp_ms % 1000 AS VARCHAR), 3, '0') || '000' ELSE '' END
        || 'Z' AS timestamp,
    is_buyer_maker, received_ms
FROM kept
