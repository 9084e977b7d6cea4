WITH RECURSIVE reachable(ticker, other) AS (
    SELECT DISTINCT ticker, ticker FROM priced
    UNION
    SELECT reachable.ticker, link.peer
    FROM reachable JOIN peer_pairs link ON link.ticker = other AND correlation >= 0.8
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
