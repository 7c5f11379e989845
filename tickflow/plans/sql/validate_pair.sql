-- Distinct pair arguments checked as the prediction API checks them.
WITH c AS (SELECT symbol AS pair FROM trade_feed WHERE symbol IS NOT NULL
           UNION SELECT pair FROM prediction_log WHERE pair IS NOT NULL)
SELECT pair,
    CASE WHEN length(pair) = 0 THEN 'empty'
         WHEN octet_length(encode(pair)) > 20 THEN 'too_long'
         WHEN NOT regexp_full_match(pair, '[\p{L}\p{N}]+') THEN 'invalid_chars' END IS NULL AS valid,
    CASE WHEN length(pair) = 0 THEN 'empty'
         WHEN octet_length(encode(pair)) > 20 THEN 'too_long'
         WHEN NOT regexp_full_match(pair, '[\p{L}\p{N}]+') THEN 'invalid_chars' END AS reason
FROM c
