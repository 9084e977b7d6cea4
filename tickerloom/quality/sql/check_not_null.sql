SELECT ticker, trading_date, column_name
FROM (UNPIVOT (SELECT ticker, trading_date,
                      COLUMNS('^(open|high|low|close)_price$|^volume$') IS NULL AS "\0" FROM staged)
      ON COLUMNS(* EXCLUDE (ticker, trading_date)) INTO NAME column_name VALUE is_missing)
WHERE is_missing
