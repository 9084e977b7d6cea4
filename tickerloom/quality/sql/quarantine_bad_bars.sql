SELECT * EXCLUDE (loaded_at),
       CASE WHEN coalesce(trim(ticker, ' '), '') = '' OR bar_date IS NULL THEN 'no_key'
            WHEN open_px IS NULL OR high_px IS NULL OR low_px IS NULL OR close_px IS NULL
                 OR volume IS NULL THEN 'missing_value'
            WHEN open_px <= 0 OR high_px <= 0 OR low_px <= 0 OR close_px <= 0 OR volume < 0
                 THEN 'not_positive'
            WHEN open_px NOT BETWEEN low_px AND high_px OR close_px NOT BETWEEN low_px AND high_px
                 THEN 'bad_range'
       END AS reason
FROM raw_bars
WHERE reason IS NOT NULL
