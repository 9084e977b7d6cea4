WITH RECURSIVE steps(ticker, bar_no, trading_date, ema_7, ema_30, variance) AS (
    SELECT ticker, bar_no, trading_date, close_price::DOUBLE, close_price::DOUBLE, NULL::DOUBLE
    FROM priced
    WHERE bar_no = 1
    UNION ALL
    SELECT bar.ticker, bar.bar_no, bar.trading_date,
           ema_7 + (close_price - ema_7) * 2 / 8, ema_30 + (close_price - ema_30) * 2 / 31,
           coalesce(0.94 * variance + 0.06 * daily_log_return ** 2, daily_log_return ** 2)
    FROM steps JOIN priced bar ON bar.ticker = steps.ticker AND bar.bar_no = steps.bar_no + 1
)
SELECT ticker, trading_date, ema_7, ema_30, sqrt(252 * variance) AS ewma_volatility FROM steps
