SELECT ticker, count(*) AS return_count, 252 * avg(r) AS annual_return,
       sqrt(252) * stddev_samp(r) AS annual_volatility,
       if(min(r) < max(r), annual_return / annual_volatility, NULL) AS sharpe_ratio,
       max(r) FILTER (in_tail) AS tail_return, avg(r) FILTER (in_tail) AS tail_mean
FROM (SELECT ticker, daily_return_pct AS r,
             row_number() OVER (PARTITION BY ticker ORDER BY r)
                 <= ceil(count(*) OVER (PARTITION BY ticker) / 20) AS in_tail
      FROM ordinary_returns)
GROUP BY ticker
HAVING count(*) >= 30
