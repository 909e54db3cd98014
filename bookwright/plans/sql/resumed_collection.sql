WITH counted AS (
    SELECT ticker, 'depth' AS feed, seq, ts_p::DATE AS day, n_levels AS n FROM depth_messages
    UNION ALL SELECT ticker, endpoint, response_id, ts_p::DATE, len(bids) + len(asks)
              FROM well_formed_books WHERE endpoint = 'depth20'
    UNION ALL SELECT ticker, 'funding', seq, ts_p::DATE, 1 FROM exact_funding
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, feed ORDER BY day, seq) AS place FROM counted
), runs AS (
    SELECT ticker, feed, day AS run_date, count(*) AS n_new, max(place) AS n_so_far FROM queued GROUP BY ALL
), clocks AS (
    SELECT ticker, min(ts_p) AS started FROM well_formed_messages GROUP BY ticker
)
SELECT 'count' AS collector, runs.feed, runs.ticker, run_date, n_new, count(seq) AS n_written,
       coalesce(sum(n), 0)::BIGINT AS n_rows, n_so_far % 120 AS n_held, min(seq) AS first_seq, max(seq) AS last_seq,
       NULL::TIMESTAMP AS clock_time
FROM runs LEFT JOIN queued ON queued.ticker = runs.ticker AND queued.feed = runs.feed
    AND place > (n_so_far - n_new) // 120 * 120 AND place <= n_so_far // 120 * 120
GROUP BY runs.feed, runs.ticker, run_date, n_new, n_so_far
UNION ALL
SELECT 'throttle', 'depth', d.ticker, d.ts_p::DATE, count(*), count(kept.seq), coalesce(sum(kept.n_levels), 0)::BIGINT,
       0, min(kept.seq), max(kept.seq),
       coalesce(max(max(kept.ts_p)) OVER (PARTITION BY d.ticker ORDER BY d.ts_p::DATE), started)
FROM depth_messages d JOIN clocks USING (ticker) LEFT JOIN throttled_collect kept ON kept.seq = d.seq
GROUP BY d.ticker, d.ts_p::DATE, started
