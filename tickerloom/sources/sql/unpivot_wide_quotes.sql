SELECT download_id, upper(symbol) AS ticker, quote_ts::DATE AS bar_date,
       if(isnan(COLUMNS('.*_px')), NULL, COLUMNS('.*_px')) AS "\0",
       if(isnan(adj_close), NULL, adj_close) AS adjusted_close,
       try_cast(trunc(volume) AS BIGINT) AS volume
FROM (SELECT download_id, quote_ts, symbol, bar.*
      FROM wide_quotes UNPIVOT (bar FOR symbol IN (COLUMNS(* EXCLUDE (download_id, quote_ts)))))
WHERE NOT isnan(close_px)
