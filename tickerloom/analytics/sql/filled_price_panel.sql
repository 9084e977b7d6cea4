SELECT grid.ticker, grid.trading_date, known.close_price, known.trading_date AS price_date,
       known.trading_date IS DISTINCT FROM grid.trading_date AS is_filled
FROM (SELECT ticker, trading_date
      FROM (SELECT ticker, min(trading_date) AS first_date, max(trading_date) AS last_date
            FROM bars GROUP BY ticker)
      JOIN sessions ON trading_date BETWEEN first_date AND last_date) grid
ASOF LEFT JOIN (SELECT * FROM bars WHERE close_price IS NOT NULL) known
    ON grid.ticker = known.ticker AND grid.trading_date >= known.trading_date
