-- Indicator rows without any outlier flag.
SELECT pair, window_start_ms, close FROM (@outlier_flags@)
WHERE NOT (open_outlier OR high_outlier OR low_outlier OR close_outlier OR volume_outlier OR rsi_14_outlier)
