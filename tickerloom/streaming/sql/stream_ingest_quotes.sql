SELECT DISTINCT * FROM typed_feed_bars WHERE ticker IS NOT NULL AND bar_date IS NOT NULL
