SELECT list_name, trading_date, count(*) AS ticker_count,
       avg(daily_return_pct) AS avg_daily_return_pct,
       100 * (product(1 + coalesce(avg_daily_return_pct, 0))
                  OVER (PARTITION BY list_name ORDER BY trading_date) - 1) AS cumulative_return
FROM indicators JOIN (SELECT DISTINCT * FROM ticker_lists) USING (ticker)
GROUP BY list_name, trading_date
