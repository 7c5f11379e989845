-- Candle messages converged by key.
@final_candles@
