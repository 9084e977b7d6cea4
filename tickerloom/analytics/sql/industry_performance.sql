WITH entries AS (SELECT * FROM ticker_sectors WHERE sector IS NOT NULL AND industry IS NOT NULL)
SELECT level, sector, industry, trading_date, count(*) AS ticker_count,
       avg(daily_return_pct) AS avg_daily_return_pct,
       count(*) FILTER (daily_return_pct > 0) AS advancing_count,
       count(*) FILTER (daily_return_pct < 0) AS declining_count
FROM indicators
JOIN (SELECT 'industry' AS level, sector, industry, ticker FROM entries
      UNION SELECT 'sector', sector, NULL, ticker FROM entries
      UNION SELECT 'market', NULL, NULL, ticker FROM entries) USING (ticker)
GROUP BY ALL
