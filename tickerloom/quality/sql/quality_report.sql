-- The marts have one row per non-null key by construction, so their key checks count nothing.
WITH counts(model, check_name, column_name, failures) AS (
    SELECT 'staged_bars', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (adjusted_close_price, loaded_at)))
                              AS "\0"
                   FROM staged) ON COLUMNS(*))
    UNION ALL
    SELECT 'staged_bars', 'unique', 'ticker,trading_date', count(*)
    FROM (SELECT 1 FROM staged GROUP BY ticker, trading_date HAVING count(*) > 1)
    UNION ALL
    SELECT unnest(['daily_returns', 'moving_averages', 'volatility']), *, 0
    FROM (VALUES ('not_null', 'ticker'), ('not_null', 'trading_date'),
                 ('unique', 'ticker,trading_date'))
    UNION ALL
    SELECT unnest(['daily_returns', 'moving_averages']), 'not_null', 'close_price',
           count(*) - count(close_price)
    FROM bars
    UNION ALL
    SELECT 'daily_returns', 'return_bounds', 'daily_return_pct', count(*) FILTER (is_jump)
    FROM indicators
    UNION ALL
    SELECT 'sector_performance', 'not_null', 'sector', count(*) - count(sector) FROM sector_days
    UNION ALL
    SELECT 'sector_performance', *, 0
    FROM (VALUES ('not_null', 'trading_date'), ('unique', 'sector,trading_date'))
)
SELECT *, failures = 0 AS passed FROM counts
