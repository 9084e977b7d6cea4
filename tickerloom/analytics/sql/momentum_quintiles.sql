WITH months AS (
    SELECT ticker, date_trunc('month', trading_date)::DATE AS month_start,
           arg_max(adjusted_close_price, trading_date) AS price
    FROM bars
    WHERE adjusted_close_price > 0
    GROUP BY ALL
),
returns AS (
    SELECT now.ticker, now.month_start, (now.price - earlier.price) / earlier.price AS r,
           1 + 5 * (row_number() OVER (same_month ORDER BY round(r, 9), now.ticker) - 1)
               // count(*) OVER same_month AS quintile
    FROM months now
    JOIN months earlier ON earlier.ticker = now.ticker
                       AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
    WINDOW same_month AS (PARTITION BY now.month_start)
)
SELECT now.month_start, now.quintile::INTEGER AS quintile, count(*) AS ticker_count,
       avg(now.r) AS avg_return, count(later.r) AS next_count, avg(later.r) AS avg_next_return
FROM returns now
LEFT JOIN returns later ON later.ticker = now.ticker
                       AND later.month_start = now.month_start + INTERVAL 1 MONTH
GROUP BY 1, 2
