SELECT ticker, last_seen, next_seen, count(*) AS missing_sessions
FROM (SELECT ticker, trading_date AS last_seen,
             lead(trading_date) OVER (PARTITION BY ticker ORDER BY trading_date) AS next_seen
      FROM bars)
JOIN sessions ON trading_date > last_seen AND trading_date < next_seen
GROUP BY ALL
