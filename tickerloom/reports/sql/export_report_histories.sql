SELECT ticker, trading_date, close_price, daily_return_pct, daily_log_return,
       row_number() OVER (ORDER BY ticker, trading_date) AS rank_no
FROM indicators
