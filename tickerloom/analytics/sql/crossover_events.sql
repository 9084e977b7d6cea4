SELECT ticker, trading_date,
       if(golden_cross_signal = 1, 'golden', 'death') AS direction, close_price,
       lead(trading_date) OVER series AS next_date,
       lead(close_price) OVER series / close_price - 1 AS return_to_next
FROM (SELECT * FROM priced
      QUALIFY bar_no > 30 AND golden_cross_signal
              <> lag(golden_cross_signal) OVER (PARTITION BY ticker ORDER BY trading_date))
WINDOW series AS (PARTITION BY ticker ORDER BY trading_date)
