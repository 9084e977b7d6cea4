SELECT *,
       close_price / nullif(lag(close_price) OVER (PARTITION BY ticker ORDER BY month_start), 0) - 1
              AS monthly_return
FROM (SELECT ticker, date_trunc('month', trading_date)::DATE AS month_start,
             first(open_price ORDER BY trading_date) FILTER (open_price IS NOT NULL) AS open_price,
             max(high_price) AS high_price, min(low_price) AS low_price,
             last(close_price ORDER BY trading_date) FILTER (close_price IS NOT NULL)
                 AS close_price,
             sum(volume)::BIGINT AS volume, count(*) AS bar_count
      FROM bars
      GROUP BY ticker, month_start)
