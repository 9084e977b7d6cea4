WITH winners AS (
    SELECT * EXCLUDE (snapshot_date)
    FROM (SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker) FROM typed_landed_bars)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, bar_date
        ORDER BY snapshot_date DESC, close_px DESC NULLS LAST, volume DESC NULLS LAST,
                 adjusted_close DESC NULLS LAST, open_px DESC NULLS LAST,
                 high_px DESC NULLS LAST, low_px DESC NULLS LAST)
)
SELECT stored.* EXCLUDE (loaded_at)
FROM raw_bars stored
ANTI JOIN winners ON winners.ticker = upper(trim(stored.ticker, ' '))
                 AND winners.bar_date = stored.bar_date
UNION ALL
SELECT * FROM winners
