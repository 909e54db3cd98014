WITH RECURSIVE chain(ticker, clock, seq) AS (
    SELECT ticker, min(ts_p), NULL::BIGINT FROM well_formed_messages GROUP BY ticker
    UNION ALL
    SELECT c.ticker, min(d.ts_p), first(d.seq ORDER BY d.ts_p, d.seq)
    FROM chain c JOIN depth_messages d ON d.ticker = c.ticker AND d.ts_p >= c.clock + INTERVAL 300 SECONDS
    GROUP BY c.ticker
)
SELECT seq, ticker, ts_p, lastupdateid, n_levels FROM depth_messages SEMI JOIN chain USING (seq)
