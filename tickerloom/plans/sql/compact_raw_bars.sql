SELECT ticker, trading_date AS bar_date, open_price AS open_px, high_price AS high_px,
       low_price AS low_px, close_price AS close_px, adjusted_close_price AS adjusted_close,
       volume, loaded_at, version_count
FROM bars
JOIN (SELECT ticker, trading_date, count(*) AS version_count FROM staged GROUP BY ALL)
    USING (ticker, trading_date)
