SELECT ticker, row_number() OVER (ORDER BY ticker) AS rank_no FROM staged GROUP BY ticker
