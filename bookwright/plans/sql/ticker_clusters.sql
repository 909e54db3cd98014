WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS partner
    FROM return_correlations WHERE n_minutes >= 20 AND correlation >= 0.5
), reached(ticker, member) AS (
    SELECT DISTINCT ticker, ticker FROM trade_bars
    UNION SELECT r.ticker, l.partner FROM reached r JOIN links l ON l.ticker = r.member
)
SELECT ticker, min(member) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links l WHERE l.ticker = r.ticker) AS n_links
FROM reached r GROUP BY ticker
