-- Metrics table keyed (coin, time_ms): newest answer wins.
SELECT * EXCLUDE (request_id, fetched_ms) FROM (@social_points@)
QUALIFY row_number() OVER (PARTITION BY coin, time_ms ORDER BY fetched_ms DESC, request_id DESC) = 1
