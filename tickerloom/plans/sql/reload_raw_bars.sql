SELECT * EXCLUDE (loaded_at) FROM raw_bars
WHERE bar_date IS NULL OR bar_date NOT BETWEEN DATE '2023-12-20' AND DATE '2024-12-18'
UNION ALL
SELECT * FROM reloaded_bars
