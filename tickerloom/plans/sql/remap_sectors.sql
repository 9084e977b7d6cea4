SELECT sector, trading_date, count(DISTINCT ticker) AS ticker_count,
       avg(daily_return_pct) AS avg_daily_return_pct,
       count(*) FILTER (daily_return_pct > 0) AS advancing_count,
       count(*) FILTER (daily_return_pct < 0) AS declining_count
FROM indicators JOIN sector_file USING (ticker)
GROUP BY ALL
