WITH loads AS (
    SELECT ticker, trading_date, loaded_at::DATE AS load_date,
           max(trading_date) OVER (ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING
                                   AND INTERVAL 1 DAY PRECEDING) AS prior_mark,
           min(load_date) OVER (PARTITION BY ticker) AS first_load_date
    FROM staged
    WHERE loaded_at IS NOT NULL
)
SELECT load_date, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count, prior_mark,
       count(*) FILTER (trading_date < prior_mark - 1) AS beyond_1_day,
       count(*) FILTER (trading_date < prior_mark - 30) AS beyond_30_days,
       min(trading_date) AS oldest_date,
       count(DISTINCT ticker) FILTER (load_date = first_load_date) AS new_tickers
FROM loads
GROUP BY load_date, prior_mark
