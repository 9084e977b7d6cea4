SELECT * EXCLUDE (loaded_at) FROM raw_bars
UNION ALL
SELECT offered.*
FROM (SELECT * REPLACE (upper(trim(ticker, ' ')) AS ticker) FROM reloaded_bars) offered
ANTI JOIN staged ON staged.ticker = offered.ticker AND staged.trading_date = offered.bar_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, bar_date
    ORDER BY close_px DESC NULLS LAST, volume DESC NULLS LAST, adjusted_close DESC NULLS LAST,
             open_px DESC NULLS LAST, high_px DESC NULLS LAST, low_px DESC NULLS LAST)
