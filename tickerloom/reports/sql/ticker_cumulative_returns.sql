SELECT ticker, trading_date,
       100 * (product(1 + coalesce(daily_return_pct, 0))
                  OVER (PARTITION BY ticker ORDER BY trading_date) - 1) AS cumulative_return
FROM indicators
WHERE ticker IN (SELECT ticker FROM ticker_lists WHERE list_name = 'chart')
