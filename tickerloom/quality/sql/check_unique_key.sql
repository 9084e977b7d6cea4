SELECT ticker, trading_date, count(*) AS row_count,
       count(DISTINCT (open_price, high_price, low_price, close_price,
                       adjusted_close_price, volume))
           AS variant_count
FROM staged
GROUP BY ticker, trading_date
HAVING count(*) > 1
