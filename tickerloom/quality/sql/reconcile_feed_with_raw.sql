SELECT ticker, trading_date,
       CASE WHEN stored.ticker IS NULL THEN 'added' WHEN feed_close IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       close_price AS stored_close, feed_close
FROM (SELECT * FROM bars WHERE trading_date BETWEEN DATE '2023-12-20' AND DATE '2024-12-18') stored
FULL JOIN (SELECT upper(trim(ticker, ' ')) AS ticker, bar_date AS trading_date,
                  max(close_px) AS feed_close
           FROM reloaded_bars WHERE close_px IS NOT NULL GROUP BY 1, 2) USING (ticker, trading_date)
WHERE (close_price = feed_close) IS NOT TRUE
