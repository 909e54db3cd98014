WITH orders AS (
    SELECT seq, ticker, 'big' AS order_kind, ts_p, side, px_00, qx_00, ts_e FROM executions WHERE feed = 'aggTrade'
    UNION ALL SELECT seq, ticker, 'liq', ts_p, side, px_00, filled_qty, ts_e FROM liquidations
)
SELECT seq, ticker, order_kind, time_bucket(INTERVAL 2 HOURS, ts_p) AS export_start, side, px_00, qx_00,
       (px_00::DECIMAL(19,8) * qx_00)::DOUBLE AS val_usd, ts_e
FROM orders JOIN thresholds USING (ticker) WHERE px_00::DECIMAL(19,8) * qx_00 > threshold_usd
