SELECT sector, ticker, trading_date, return_30,
       return_30 - avg(return_30) OVER peers AS excess_return,
       rank() OVER (peers ORDER BY round(return_30, 9) DESC) AS sector_rank
FROM (SELECT ticker, trading_date,
             lag(close_price, 30) OVER (PARTITION BY ticker ORDER BY trading_date) AS earlier,
             (close_price - earlier) / earlier AS return_30
      FROM priced)
JOIN sector_members USING (ticker)
WHERE return_30 IS NOT NULL
WINDOW peers AS (PARTITION BY sector, trading_date)
