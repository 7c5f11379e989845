-- IQR outlier flags per indicator row.
SELECT pair, window_start_ms, open_outlier, high_outlier, low_outlier, close_outlier, volume_outlier, rsi_14_outlier
FROM (@outlier_flags@)
