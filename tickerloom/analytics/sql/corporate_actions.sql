WITH levels AS (
    SELECT ticker, trading_date, close_price, adjusted_close_price AS adjusted,
           ln(adjusted / close_price) AS level,
           row_number() OVER (PARTITION BY ticker ORDER BY trading_date) AS bar_no
    FROM bars
    WHERE close_price > 0 AND adjusted_close_price > 0
),
sound AS (
    SELECT * FROM levels own
    WHERE NOT EXISTS (
        SELECT * FROM levels earlier JOIN levels later USING (ticker)
        WHERE ticker = own.ticker
          AND own.bar_no - earlier.bar_no BETWEEN 1 AND 5
          AND later.bar_no - own.bar_no BETWEEN 1 AND 5
          AND abs(own.level - earlier.level)
              > 0.0005 + 0.0002 / least(own.close_price, own.adjusted)
          AND abs(later.level - earlier.level) < 0.1 * abs(own.level - earlier.level))
),
steps AS (
    SELECT *, lag(close_price) OVER series AS prev_close,
           lag(adjusted) OVER series AS prev_adjusted,
           (adjusted / close_price) / (prev_adjusted / prev_close) AS step,
           count(*) OVER (series ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS bars_around
    FROM sound
    WINDOW series AS (PARTITION BY ticker ORDER BY trading_date)
)
SELECT ticker, trading_date AS ex_date,
       CASE WHEN bars_around < 4 THEN 'unconfirmed'
            WHEN step > 1 AND step < 1.2 THEN 'dividend'
            WHEN (step >= 1.2 OR step <= 1 / 1.2)
             AND abs(ln(adjusted / prev_adjusted)) < abs(ln(close_price / prev_close)) THEN 'split'
            ELSE 'restatement' END AS action,
       if(action = 'split', step, NULL) AS split_ratio,
       if(action = 'dividend', prev_close * (1 - 1 / step), NULL) AS dividend
FROM steps
WHERE abs(step - 1) > 0.0005 + 0.0002 / least(close_price, adjusted, prev_close, prev_adjusted)
