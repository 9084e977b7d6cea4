SELECT trading_date, close_price, sma_7, sma_30 FROM indicators WHERE ticker = 'ZQINDEX'
