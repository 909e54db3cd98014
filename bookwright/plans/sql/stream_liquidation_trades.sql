SELECT l.seq, l.ticker, l.liq_type, l.ts_e, l.val_usd, count(t.seq) AS n_trades,
       coalesce(sum(t.qx_00), 0) AS traded_qty, min(t.px_00) AS low_px, max(t.px_00) AS high_px
FROM (SELECT * FROM distinct_liquidations SEMI JOIN large_liquidations USING (seq)) l
LEFT JOIN distinct_trades t ON t.ticker = l.ticker AND t.ts_e BETWEEN l.ts_e AND l.ts_e + INTERVAL 30 SECONDS
GROUP BY ALL
