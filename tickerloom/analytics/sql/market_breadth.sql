SELECT trading_date, count(*) AS ticker_count,
       count(*) FILTER (daily_return_pct > 0) AS advancing_count,
       count(*) FILTER (daily_return_pct < 0) AS declining_count,
       (sum(advancing_count - declining_count) OVER (ORDER BY trading_date))::BIGINT
           AS advance_decline_line,
       count(*) FILTER (close_price::DECIMAL(38, 4) * count_30 > total_30) AS above_average_count,
       count(*) FILTER (golden_cross_signal = 1) AS golden_cross_count
FROM indicators
GROUP BY trading_date
