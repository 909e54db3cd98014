WITH fillers AS (
    SELECT a.*, n_expected - n_found AS n_missing, found_qty
    FROM aggregate_ranges a JOIN agg_trade_reconciliation r USING (ticker, aggr_trade_id)
    WHERE outcome = 'incomplete' AND a.qx_00 > found_qty AND NOT EXISTS (
        SELECT * FROM aggregate_ranges b
        WHERE b.ticker = a.ticker AND b.aggr_trade_id < a.aggr_trade_id AND b.f <= b.l AND b.f <= a.l AND a.f <= b.l)
), holes AS (
    SELECT ticker, f AS id FROM fillers
    UNION SELECT ticker, trade_id::HUGEINT + 1 FROM distinct_trades
    EXCEPT SELECT ticker, trade_id FROM distinct_trades
)
SELECT ticker, trade_id, 'trade' AS origin, 1::BIGINT AS n_trades, side, px_00, qx_00, ts_e FROM distinct_trades
UNION ALL
SELECT ticker, (SELECT min(id) FROM holes h WHERE h.ticker = a.ticker AND id BETWEEN f AND l)::BIGINT, 'aggregate',
       n_missing, side, px_00, (qx_00 - found_qty)::DECIMAL(18,8), ts_e
FROM fillers a
