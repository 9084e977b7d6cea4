SELECT ticker, close_price, 100 * daily_return_pct AS return_pct,
       if(sma_30 > 0, 100 * (close_price / sma_30 - 1), NULL) AS vs_30d_avg,
       100 * annualized_volatility_30d AS vol_30d_pct,
       if(golden_cross_signal = 1, '✅ Yes', '—') AS golden_cross,
       row_number() OVER (ORDER BY round(vs_30d_avg, 9) DESC NULLS LAST, ticker) AS rank_no
FROM indicators
WHERE trading_date = (SELECT max(trading_date) FROM bars)
