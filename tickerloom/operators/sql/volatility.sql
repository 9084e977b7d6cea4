SELECT ticker, trading_date, close_price, sma_7, sma_30,
       annualized_volatility_30d, annualized_volatility_7d, golden_cross_signal
FROM indicators
