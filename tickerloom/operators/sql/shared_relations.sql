-- Relations that the other SQL files build on.
WITH staged AS (
    SELECT upper(trim(ticker, ' ')) AS ticker, bar_date AS trading_date,
           open_px AS open_price, high_px AS high_price, low_px AS low_price,
           close_px AS close_price, adjusted_close AS adjusted_close_price, volume, loaded_at
    FROM raw_bars
    WHERE ticker IS NOT NULL AND bar_date IS NOT NULL
),
-- The current version of each bar.
bars AS (
    SELECT * FROM staged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, trading_date
        ORDER BY loaded_at DESC NULLS LAST, close_price DESC NULLS LAST, volume DESC NULLS LAST,
                 adjusted_close_price DESC NULLS LAST, open_price DESC NULLS LAST,
                 high_price DESC NULLS LAST, low_price DESC NULLS LAST)
),
-- Every bar's frames, once among all bars and once among those with a positive close.
frames AS (
    SELECT *, row_number() OVER series AS bar_no, lag(close_price) OVER series AS prev_close,
           sum(close_price) OVER (series ROWS 6 PRECEDING) AS total_7,
           count(close_price) OVER (series ROWS 6 PRECEDING) AS count_7,
           sum(close_price) OVER (series ROWS 29 PRECEDING) AS total_30,
           count(close_price) OVER (series ROWS 29 PRECEDING) AS count_30
    FROM (SELECT *, false AS priced_only FROM bars
          UNION ALL SELECT *, true FROM bars WHERE close_price > 0)
    WINDOW series AS (PARTITION BY priced_only, ticker ORDER BY trading_date)
),
ratios AS (
    SELECT *,
           (close_price::DECIMAL(19, 4) - prev_close)::DOUBLE / nullif(prev_close, 0)::DOUBLE
               AS daily_return_pct,
           prev_close <> 0 AND 2 * abs(close_price::DECIMAL(38, 4) - prev_close) > abs(prev_close)
               AS is_jump,
           CASE WHEN sign(close_price) * sign(prev_close) = 1
                THEN ln(close_price::DOUBLE / prev_close::DOUBLE) END AS daily_log_return,
           total_7::DOUBLE / count_7 AS sma_7, total_30::DOUBLE / count_30 AS sma_30,
           coalesce(total_7 * count_30 > total_30 * count_7, false)::INTEGER AS golden_cross_signal
    FROM frames
),
volatilities AS (
    SELECT *,
           sqrt(252 * var_samp(daily_log_return) OVER (series ROWS 29 PRECEDING))
               AS annualized_volatility_30d,
           sqrt(252 * var_samp(daily_log_return) OVER (series ROWS 6 PRECEDING))
               AS annualized_volatility_7d
    FROM ratios
    WINDOW series AS (PARTITION BY priced_only, ticker ORDER BY trading_date)
),
indicators AS (SELECT * FROM volatilities WHERE NOT priced_only),
priced AS (SELECT * FROM volatilities WHERE priced_only),
ordinary_returns AS (SELECT ticker, trading_date, daily_return_pct FROM priced WHERE NOT is_jump),
sessions AS (SELECT DISTINCT trading_date FROM staged WHERE isodow(trading_date) <= 5),
sector_members AS (SELECT DISTINCT ticker, sector FROM ticker_sectors WHERE sector IS NOT NULL),
sector_days AS (
    SELECT sector, trading_date, count(DISTINCT ticker) AS ticker_count,
           avg(daily_return_pct) AS avg_daily_return_pct, avg(daily_log_return) AS avg_log_return,
           count(*) FILTER (daily_return_pct > 0) AS advancing_count,
           count(*) FILTER (daily_return_pct < 0) AS declining_count,
           max(daily_return_pct) AS best_return_pct, min(daily_return_pct) AS worst_return_pct,
           stddev_samp(daily_return_pct) AS return_dispersion,
           floor(1000 * advancing_count / ticker_count + 0.5) / 10 AS breadth_pct
    FROM indicators JOIN ticker_sectors USING (ticker)
    GROUP BY sector, trading_date
),
-- Both orders of every two tickers of one industry whose correlation is defined.
peer_pairs AS (
    SELECT pair.ticker, pair.peer, count(*) AS common_days,
           corr(own.daily_return_pct, other.daily_return_pct) AS correlation
    FROM (SELECT DISTINCT a.ticker, b.ticker AS peer
          FROM ticker_sectors a JOIN ticker_sectors b USING (industry)
          WHERE a.ticker <> b.ticker) pair
    JOIN ordinary_returns own ON own.ticker = pair.ticker
    JOIN ordinary_returns other ON other.ticker = pair.peer
                               AND other.trading_date = own.trading_date
    GROUP BY pair.ticker, pair.peer
    HAVING count(*) >= 60 AND min(own.daily_return_pct) < max(own.daily_return_pct)
                          AND min(other.daily_return_pct) < max(other.daily_return_pct)
),
-- Quotes with a close, as bars of doubles and as bars of the raw table's types.
feed_bars AS (
    SELECT ticker, quote_ts::DATE AS bar_date,
           if(isnan(COLUMNS('.*_px')), NULL, COLUMNS('.*_px')) AS "\0",
           if(isnan(adj_close), NULL, adj_close) AS adjusted_close,
           try_cast(trunc(volume) AS BIGINT) AS volume
    FROM quote_feed
    WHERE NOT isnan(close_px)
),
typed_feed_bars AS (
    SELECT ticker, bar_date,
           try_cast(COLUMNS('.*_px|adjusted_close') AS DECIMAL(18, 4)) AS "\0", volume
    FROM feed_bars
),
typed_landed_bars AS (
    SELECT ticker, bar_date,
           try_cast(COLUMNS('.*_px|adjusted_close') AS DECIMAL(18, 4)) AS "\0",
           volume, snapshot_date
    FROM landed_bars
),
-- What the reload of 2024-12-19 inserts.
reloaded_bars AS (
    SELECT * FROM typed_feed_bars
    WHERE bar_date BETWEEN DATE '2023-12-20' AND DATE '2024-12-18'
      AND ticker IN (SELECT ticker FROM ticker_lists WHERE list_name = 'load')
),
-- The well-formed lines of the sector file.
sector_file AS (
    SELECT nullif(replace(regexp_replace(COLUMNS(*), '(?s)^"(.*)"$', '\1'), '""', '"'), '') AS "\0"
    FROM (SELECT unnest(regexp_extract(line_text || ',', repeat('("(?:[^"]|"")*"|[^,"]*),', 4),
                                       ['ticker', 'company_name', 'sector', 'industry']))
          FROM sector_lines
          WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){4}')
            AND line_text <> 'ticker,company_name,sector,industry')
)
