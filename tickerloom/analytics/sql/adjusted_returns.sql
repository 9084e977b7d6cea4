SELECT ticker, trading_date, adjusted_close_price,
       adjusted_close_price / lag(adjusted_close_price) OVER series - 1 AS adjusted_return,
       100 * (adjusted_close_price / first(adjusted_close_price) OVER series - 1)
           AS cumulative_return
FROM bars
WHERE adjusted_close_price > 0
WINDOW series AS (PARTITION BY ticker ORDER BY trading_date)
