SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (ticker IS NULL OR bar_date IS NULL) AS null_key_count,
       count(*) FILTER (open_px IS NULL OR high_px IS NULL OR low_px IS NULL OR close_px IS NULL
                        OR volume IS NULL) AS missing_value_count,
       max(bar_date) AS newest_date
FROM raw_bars
WHERE loaded_at IS NOT NULL
GROUP BY hour_start
