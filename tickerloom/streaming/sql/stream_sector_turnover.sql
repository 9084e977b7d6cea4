SELECT sector, trading_date, count(*) AS ticker_count, sum(volume)::BIGINT AS total_volume,
       sum(close_price::DECIMAL(38, 4) * volume) AS traded_value
FROM bars JOIN sector_members USING (ticker)
GROUP BY ALL
