SELECT ticker, count(*) AS bar_count, count(*) FILTER (is_held) AS held_count,
       100 * (coalesce(product(1 + daily_return_pct) FILTER (is_held), 1) - 1) AS signal_return,
       100 * (arg_max(close_price, bar_no) / arg_min(close_price, bar_no) - 1) AS hold_return
FROM (SELECT *, lag(golden_cross_signal) OVER (PARTITION BY ticker ORDER BY bar_no) = 1 AS is_held
      FROM priced)
GROUP BY ticker
