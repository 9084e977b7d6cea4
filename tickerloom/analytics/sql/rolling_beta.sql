SELECT ticker, trading_date,
       if(min(m) OVER frame < max(m) OVER frame, regr_slope(r, m) OVER frame, NULL) AS beta,
       if(beta IS NOT NULL AND min(r) OVER frame < max(r) OVER frame, corr(r, m) OVER frame, NULL)
           AS correlation
FROM (SELECT ticker, trading_date, daily_return_pct AS r FROM ordinary_returns)
JOIN (SELECT trading_date, daily_return_pct AS m FROM ordinary_returns WHERE ticker = 'ZQINDEX')
    USING (trading_date)
WINDOW frame AS (PARTITION BY ticker ORDER BY trading_date ROWS 29 PRECEDING)
QUALIFY count(*) OVER frame = 30
