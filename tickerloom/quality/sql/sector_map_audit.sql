SELECT ticker,
       CASE WHEN entries IS NULL THEN 'unmapped' WHEN dates IS NULL THEN 'no_bars'
            WHEN named < entries THEN 'no_sector' WHEN sectors > 1 THEN 'conflicting'
            WHEN entries > 1 THEN 'repeated'
       END AS issue,
       coalesce(dates, 0) AS bar_count, coalesce(entries, 0) AS map_rows
FROM (SELECT ticker, count(*) AS dates FROM bars GROUP BY ticker)
FULL JOIN (SELECT ticker, count(*) AS entries, count(sector) AS named,
                  count(DISTINCT sector) AS sectors
           FROM ticker_sectors WHERE ticker IS NOT NULL GROUP BY ticker) USING (ticker)
WHERE issue IS NOT NULL
