-- Calendar features per indicator row (UTC).
SELECT pair, window_start_ms,
    CAST(hour(epoch_ms(window_start_ms)) AS INTEGER) AS hour,
    CAST(isodow(epoch_ms(window_start_ms)) - 1 AS INTEGER) AS day_of_week,
    CAST(day(epoch_ms(window_start_ms)) AS INTEGER) AS day_of_month,
    CAST(isodow(epoch_ms(window_start_ms)) - 1 >= 5 AS INTEGER) AS is_weekend,
    CAST(hour(epoch_ms(window_start_ms)) IN (15, 16, 17) AS INTEGER) AS is_peak_hour,
    CAST(isodow(epoch_ms(window_start_ms)) - 1 IN (0, 2) AS INTEGER) AS is_strong_day,
    sin(2 * pi() * hour(epoch_ms(window_start_ms)) / 24) AS hour_sin,
    cos(2 * pi() * hour(epoch_ms(window_start_ms)) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(epoch_ms(window_start_ms)) - 1) / 7) AS dow_sin,
    cos(2 * pi() * (isodow(epoch_ms(window_start_ms)) - 1) / 7) AS dow_cos
FROM (@technical_indicators@)
