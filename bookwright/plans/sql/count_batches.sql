WITH messages AS (
    SELECT ticker, 'depth' AS feed, seq, ts_p, n_levels AS n FROM depth_messages
    UNION ALL
    SELECT ticker, endpoint, response_id, ts_p, len(bids) + len(asks) FROM well_formed_books WHERE endpoint = 'depth20'
    UNION ALL SELECT ticker, 'funding', seq, ts_p, 1 FROM exact_funding
)
SELECT ticker, feed, batch_no, min(seq) AS first_seq, max(seq) AS last_seq, arg_max(ts_p, seq) AS last_ts_p,
       count(*) AS n_messages, sum(n)::BIGINT AS n_rows, count(*) = 120 AS written
FROM (SELECT *, (row_number() OVER (PARTITION BY ticker, feed ORDER BY seq) - 1) // 120 AS batch_no FROM messages)
GROUP BY ALL
