SELECT ticker, trading_date, volume, avg(volume) OVER earlier AS usual_volume,
       volume / usual_volume AS volume_ratio, daily_return_pct
FROM indicators
WINDOW earlier AS (PARTITION BY ticker ORDER BY trading_date
                   ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY bar_no > 30 AND usual_volume > 0
    AND volume::HUGEINT * count(volume) OVER earlier > 3 * sum(volume) OVER earlier
