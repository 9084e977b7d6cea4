WITH daily AS (
    SELECT sector, trading_date, avg(daily_return_pct) AS r
    FROM ordinary_returns JOIN sector_members USING (ticker)
    GROUP BY ALL
)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS common_days,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM daily a JOIN daily b USING (trading_date)
WHERE a.sector < b.sector
GROUP BY 1, 2
HAVING count(*) >= 30
