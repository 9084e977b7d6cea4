SELECT ticker, trading_date, close_price, daily_return_pct, sma_7, sma_30, golden_cross_signal
FROM indicators
QUALIFY trading_date = max(trading_date) OVER (PARTITION BY ticker)
