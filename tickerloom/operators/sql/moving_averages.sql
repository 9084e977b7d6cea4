SELECT ticker, trading_date, close_price, sma_7, sma_30,
       if(sma_7 > 0, close_price / sma_7, NULL) AS price_to_sma_7,
       if(sma_30 > 0, close_price / sma_30, NULL) AS price_to_sma_30
FROM indicators
