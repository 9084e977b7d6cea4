SELECT ticker, trading_date, open_price, high_price, low_price, close_price, volume, prev_close,
       (close_price::DECIMAL(19, 4) - prev_close)::DECIMAL(19, 4) AS price_change,
       daily_return_pct, daily_log_return
FROM indicators
