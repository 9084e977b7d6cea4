SELECT ticker, min(trading_date) AS start_date, max(trading_date) AS end_date,
       count(*) AS bar_count, close_price
FROM (SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, close_price ORDER BY bar_no) AS run
      FROM indicators WHERE close_price IS NOT NULL)
GROUP BY ticker, close_price, run
HAVING count(*) >= 7
