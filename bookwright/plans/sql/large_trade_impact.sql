WITH priced AS (
    SELECT ticker, aggr_trade_id, horizon_s, side, ts_e,
           (SELECT arg_max(t.px_00, (t.ts_e, t.trade_id)) FROM distinct_trades t
            WHERE t.ticker = e.ticker AND t.ts_e < e.ts_e) AS px_before,
           (SELECT arg_max(t.px_00, (t.ts_e, t.trade_id)) FROM distinct_trades t
            WHERE t.ticker = e.ticker AND t.ts_e > e.ts_e AND t.ts_e <= e.ts_e + to_seconds(horizon_s)) AS px_after
    FROM (SELECT *, unnest([10, 60, 300]) AS horizon_s FROM distinct_large_trades) e
)
SELECT *, if(side = 'BUY', 10000, -10000) * (px_after - px_before)::DOUBLE / nullif(px_before, 0)::DOUBLE AS impact_bps
FROM priced
