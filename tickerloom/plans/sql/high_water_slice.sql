SELECT *
FROM (SELECT unnest([1, 30]) AS lookback_days, ticker, trading_date, close_price FROM staged)
WHERE trading_date + lookback_days
      >= (SELECT max(trading_date) FROM staged WHERE loaded_at < DATE '2024-12-11')
