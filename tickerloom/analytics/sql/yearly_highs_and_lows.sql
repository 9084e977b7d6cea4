SELECT ticker, trading_date, close_price,
       max(close_price) OVER past_year AS prior_high, min(close_price) OVER past_year AS prior_low,
       (close_price > prior_high) IS TRUE AS is_new_high,
       (close_price < prior_low) IS TRUE AS is_new_low
FROM priced
WINDOW past_year AS (PARTITION BY ticker ORDER BY trading_date
                     RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
