SELECT sector, trading_date,
       100 * (product(1 + coalesce(avg_daily_return_pct, 0))
                  OVER (PARTITION BY sector ORDER BY trading_date) - 1) AS cumulative_return
FROM sector_days
