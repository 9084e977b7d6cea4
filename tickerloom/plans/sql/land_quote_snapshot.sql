SELECT *, DATE '2024-12-18' AS snapshot_date
FROM feed_bars
WHERE bar_date BETWEEN DATE '2023-12-20' AND DATE '2024-12-18'
  AND ticker IN (SELECT ticker FROM ticker_lists WHERE list_name = 'landing')
