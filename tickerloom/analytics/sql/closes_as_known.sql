SELECT DISTINCT ON (cutoff_date, ticker) cutoff_date, ticker, trading_date, close_price
FROM (SELECT DISTINCT last_day(loaded_at) + 1 AS cutoff_date FROM staged)
JOIN staged ON loaded_at < cutoff_date
ORDER BY trading_date DESC, loaded_at DESC, close_price DESC NULLS LAST
