SELECT list_name, request.ticker, if(count(quote_ts) = 0, 'absent', 'no_close') AS reason,
       count(quote_ts) AS feed_rows
FROM (SELECT DISTINCT * FROM ticker_lists WHERE list_name IN ('load', 'landing')) request
LEFT JOIN quote_feed ON quote_feed.ticker = request.ticker
                    AND quote_ts >= DATE '2023-12-20' AND quote_ts < DATE '2024-12-19'
GROUP BY list_name, request.ticker
HAVING count(*) FILTER (NOT isnan(close_px)) = 0
