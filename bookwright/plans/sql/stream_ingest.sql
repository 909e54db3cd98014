WITH messages AS (
    SELECT m.ts_p, m.ticker, m.feed, coalesce(d.n_levels, (m.feed != 'aggTrade' OR l.seq IS NOT NULL)::BIGINT) AS n
    FROM well_formed_messages m LEFT JOIN depth_messages d ON d.seq = m.seq LEFT JOIN large_trades l ON l.seq = m.seq
    UNION ALL
    SELECT ts_p, ticker, 'order_book', len(bids) + len(asks) FROM well_formed_books WHERE endpoint = 'rest'
)
SELECT date_trunc('hour', ts_p) AS batch_start, ticker, feed, count(*) AS n_messages, sum(n)::BIGINT AS n_rows
FROM messages GROUP BY ALL
