"""tickflow: market-data analytics on Spark DataFrames and Structured Streaming.

Trade messages become OHLCV candles, candles become bounded-lookback technical
indicators, indicators feed signal views, social and news sentiment are joined
into model features, and the resulting frames are validated, checked for drift
and used to train and apply price models. Every job is a function from
DataFrames (or a data folder) to a DataFrame, so batch backfills and streams
share one definition.
"""

__version__ = "0.1.0"
