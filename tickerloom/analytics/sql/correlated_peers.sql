SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer))::INTEGER
           AS rank_no,
       peer, common_days, correlation
FROM peer_pairs
QUALIFY rank_no <= 5
