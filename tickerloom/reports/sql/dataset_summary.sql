SELECT max(trading_date) AS as_of_date, count(DISTINCT ticker) AS ticker_count,
       count(DISTINCT (ticker, trading_date)) AS bar_count, count(*) AS row_count
FROM staged
