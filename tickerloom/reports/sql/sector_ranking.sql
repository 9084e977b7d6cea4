SELECT sector, 100 * avg_daily_return_pct AS return_pct, breadth_pct, ticker_count,
       row_number() OVER (ORDER BY round(return_pct, 9) NULLS LAST, sector NULLS LAST) AS rank_no
FROM sector_days
WHERE trading_date = (SELECT max(trading_date) FROM sector_days)
