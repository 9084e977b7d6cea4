SELECT * EXCLUDE (loaded_at) FROM raw_bars
UNION ALL
SELECT * EXCLUDE (snapshot_date) FROM typed_landed_bars
WHERE snapshot_date = (SELECT max(snapshot_date) FROM landed_bars)
