"""Queries with an oracle statement, and the columns that identify a row."""

from tickflow.plans import health, market, news, predictions, quality, social, training

CASES = {
    "normalize_trades": (market.normalize_trades, None),
    "ingest_trades": (market.ingest_trades, None),
    "trades_table": (market.trades_table, ["pair", "timestamp_ms"]),
    "trade_messages_json": (market.trade_messages_json, None),
    "ohlcv": (market.ohlcv, ["pair", "window_start_ms", "candle_seconds"]),
    "ohlcv_multi": (market.ohlcv_multi, ["pair", "window_start_ms", "candle_seconds"]),
    "ohlcv_rollup": (market.ohlcv_rollup, ["pair", "window_start_ms", "candle_seconds"]),
    "vwap": (market.vwap, ["pair", "window_start_ms", "candle_seconds"]),
    "order_flow": (market.order_flow, ["pair", "window_start_ms"]),
    "market_anomalies": (market.market_anomalies, ["pair", "window_start_ms"]),
    "scan_horizon": (market.scan_horizon, ["window_start_ms"]),
    "candle_upsert": (market.candle_upsert, ["pair", "window_start_ms", "candle_seconds"]),
    "union_live_backfill": (market.union_live_backfill, ["pair", "window_start_ms", "candle_seconds"]),
    "validate_pair": (market.validate_pair, ["pair"]),
    "technical_indicators": (market.technical_indicators, ["pair", "window_start_ms", "candle_seconds"]),
    "obv_all_time": (market.obv_all_time, ["pair", "window_start_ms", "candle_seconds"]),
    "bb_width": (market.bb_width, ["pair", "window_start_ms", "candle_seconds"]),
    "latest_indicators": (market.latest_indicators, ["pair"]),
    "rsi_signals": (market.rsi_signals, ["pair", "window_start_ms"]),
    "macd_signals": (market.macd_signals, ["pair", "window_start_ms"]),
    "bbands_position": (market.bbands_position, ["pair", "window_start_ms"]),
    "trend_analysis": (market.trend_analysis, ["pair", "window_start_ms"]),
    "market_signals": (market.market_signals, ["pair"]),
    "latest_rsi": (market.latest_rsi, ["pair"]),
    "latest_macd_hist": (market.latest_macd_hist, ["pair"]),
    "series_candlestick": (market.series_candlestick, ["time"]),
    "series_price_sma": (market.series_price_sma, ["time"]),
    "rsi_histogram": (market.rsi_histogram, ["bin_start"]),
    "news_ingest": (news.news_ingest, ["id"]),
    "news_incremental": (news.news_incremental, ["id", "polled_ms"]),
    "parse_sentiment": (news.parse_sentiment, None),
    "news_sentiment": (news.news_sentiment, ["coin", "timestamp_ms"]),
    "sentiment_24h": (news.sentiment_24h, ["coin"]),
    "news_impact": (news.news_impact, ["pair", "horizon_min"]),
    "news_stats": (news.news_stats, None),
    "latest_sentiment": (news.latest_sentiment, ["coin"]),
    "upsert_predictions": (predictions.upsert_predictions, ["pair", "ts_ms", "model_name"]),
    "latest_prediction": (predictions.latest_prediction, ["pair"]),
    "latest_predictions_all": (predictions.latest_predictions_all, ["pair"]),
    "recent_predictions": (predictions.recent_predictions, ["rank"]),
    "export_predictions_24h": (predictions.export_predictions_24h, ["pair", "ts_ms", "model_name"]),
    "prediction_accuracy": (predictions.prediction_accuracy, ["model_name"]),
    "version_comparison": (predictions.version_comparison, ["model_name", "version_a", "version_b"]),
    "prediction_band": (predictions.prediction_band, ["pair", "predicted_ts_ms"]),
    "performance": (predictions.performance, ["model_name", "period"]),
    "social_ingest": (social.social_ingest, ["coin", "time_ms"]),
    "flatten_social": (social.flatten_social, None),
    "flatten_topic": (social.flatten_topic, None),
    "latest_social": (social.latest_social, ["coin"]),
    "coins_list": (social.coins_list, ["rank"]),
    "series_range": (social.series_range, ["time"]),
    "scan_social_horizon": (social.scan_social_horizon, ["time_ms"]),
    "check_ohlcv": (quality.check_ohlcv, ["pair", "window_start_ms", "candle_seconds"]),
    "check_indicators": (quality.check_indicators, ["pair", "window_start_ms"]),
    "price_ranges": (quality.price_ranges, ["column"]),
    "indicator_ranges": (quality.indicator_ranges, ["rule"]),
    "outliers_iqr": (quality.outliers_iqr, ["pair", "window_start_ms"]),
    "remove_outliers": (quality.remove_outliers, ["pair", "window_start_ms"]),
    "quality_report": (quality.quality_report, ["column", "metric"]),
    "schema_validation": (quality.schema_validation, None),
    "feature_completeness": (quality.feature_completeness, ["feature"]),
    "stage_health": (health.stage_health, None),
    "volume_per_pair": (health.volume_per_pair, ["pair"]),
    "stage_checks": (health.stage_checks, ["stage"]),
    "health_status": (health.health_status, ["check"]),
    "time_features": (training.time_features, ["pair", "window_start_ms"]),
    "social_features": (training.social_features, ["pair", "window_start_ms"]),
    "target_lead": (training.target_lead, ["pair", "window_start_ms"]),
    "training_frame": (training.training_frame, ["pair", "window_start_ms"]),
    "missing_ratio": (training.missing_ratio, ["pair"]),
    "time_series_split": (training.time_series_split, ["pair", "fold", "window_start_ms"]),
    "baseline_mae": (training.baseline_mae, ["pair"]),
    "backtest_baseline": (training.backtest_baseline, ["pair"]),
    "data_drift": (training.data_drift, ["pair", "feature"]),
    "target_drift": (training.target_drift, ["pair"]),
    "strategy_backtest": (market.strategy_backtest, ["pair"]),
    "conformal_intervals": (predictions.conformal_intervals, ["pair", "ts_ms", "model_name"]),
    "retrain_check": (training.retrain_check, ["pair"]),
    "drift_report": (training.drift_report, ["pair", "feature"]),
}

JSON_COLUMNS = {"trade_messages_json": ("value",)}
