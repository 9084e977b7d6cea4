SELECT ticker, trading_date, close_price, prev_close, daily_return_pct FROM indicators WHERE is_jump
