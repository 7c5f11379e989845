-- Clean trades as keyed JSON messages.
WITH t AS (@clean_trades@)
SELECT pair AS key,
       json_object('product_id', pair, 'price', price, 'quantity', quantity,
                   'timestamp', timestamp, 'timestamp_ms', timestamp_ms)::VARCHAR AS value,
       timestamp_ms
FROM t
