SELECT ticker, 100 * annualized_volatility_30d AS vol_pct,
       row_number() OVER (ORDER BY round(vol_pct, 9) NULLS LAST, ticker) AS rank_no
FROM indicators
WHERE trading_date = (SELECT max(trading_date) FROM bars)
