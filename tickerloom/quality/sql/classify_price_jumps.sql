WITH moves AS (
    SELECT *, if(is_jump, sign(daily_return_pct), 0) AS direction,
           lag(adjusted_close_price::DECIMAL(38, 4)) OVER series AS prev_adjusted,
           lag(direction) OVER series AS prev_direction,
           lead(direction) OVER series AS next_direction
    FROM indicators
    WINDOW series AS (PARTITION BY ticker ORDER BY trading_date)
)
SELECT ticker, trading_date, daily_return_pct,
       (adjusted_close_price - prev_adjusted) / nullif(prev_adjusted, 0) AS adjusted_return,
       CASE WHEN close_price <= 0 OR prev_close <= 0
                 OR -direction IN (prev_direction, next_direction) THEN 'bad_tick'
            WHEN prev_adjusted <> 0
                 AND 2 * abs(adjusted_close_price - prev_adjusted) <= abs(prev_adjusted)
                 THEN 'split'
            ELSE 'unexplained'
       END AS cause
FROM moves
WHERE is_jump
