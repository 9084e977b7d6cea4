WITH closes AS (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trading_date) AS prev_close
    FROM (SELECT ticker, trading_date, close_price FROM bars
          WHERE trading_date NOT BETWEEN DATE '2023-12-20' AND DATE '2024-12-18'
          UNION ALL
          SELECT upper(trim(ticker, ' ')), bar_date, max(close_px) FROM reloaded_bars GROUP BY ALL)
)
SELECT ticker, trading_date, close_price,
       close_price / nullif(prev_close, 0) - 1 AS daily_return_pct,
       avg(close_price) OVER frame AS sma_30,
       sqrt(252 * var_samp(CASE WHEN sign(close_price) * sign(prev_close) = 1
                                THEN ln(close_price / prev_close) END) OVER frame)
           AS annualized_volatility_30d
FROM closes
WINDOW frame AS (PARTITION BY ticker ORDER BY trading_date ROWS 29 PRECEDING)
