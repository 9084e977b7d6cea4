SELECT ticker, trading_date AS last_date, close_price AS last_close,
       (max(trading_date) OVER () - trading_date)::INTEGER AS days_behind
FROM bars
QUALIFY trading_date = max(trading_date) OVER (PARTITION BY ticker) AND days_behind > 0
