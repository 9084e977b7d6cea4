WITH winners AS (
    SELECT * FROM (SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker) FROM landed_bars)
    WHERE isfinite(close_px)
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker, bar_date, snapshot_date
                                   ORDER BY close_px DESC, volume DESC NULLS LAST)
),
changes AS (
    SELECT * FROM winners
    WINDOW snapshots AS (PARTITION BY ticker, bar_date ORDER BY snapshot_date)
    QUALIFY close_px IS DISTINCT FROM lag(close_px) OVER snapshots
         OR volume IS DISTINCT FROM lag(volume) OVER snapshots
)
SELECT ticker, bar_date, (row_number() OVER snapshots)::INTEGER AS version_no, close_px, volume,
       snapshot_date AS valid_from, lead(snapshot_date) OVER snapshots AS valid_to
FROM changes
WINDOW snapshots AS (PARTITION BY ticker, bar_date ORDER BY snapshot_date)
