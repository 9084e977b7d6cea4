SELECT sector, trading_date, if(daily_return_pct > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY sector, trading_date, side
                           ORDER BY round(abs(daily_return_pct), 9) DESC, ticker))::INT AS rank_no,
       ticker, daily_return_pct
FROM indicators JOIN sector_members USING (ticker)
WHERE daily_return_pct <> 0
QUALIFY rank_no <= 5
