WITH model_keys AS (
    SELECT 'staged_bars' AS model, ticker AS series, trading_date FROM staged
    UNION ALL
    SELECT unnest(['daily_returns', 'moving_averages', 'volatility']), ticker, trading_date
    FROM bars
    UNION ALL
    SELECT 'sector_performance', sector, trading_date FROM sector_days
)
SELECT model, count(trading_date) AS row_count,
       count(DISTINCT [series]) FILTER (trading_date IS NOT NULL) AS series_count,
       min(trading_date) AS first_date, max(trading_date) AS last_date
FROM (SELECT unnest(['staged_bars', 'daily_returns', 'moving_averages', 'volatility',
                     'sector_performance']) AS model)
LEFT JOIN model_keys USING (model)
GROUP BY model
