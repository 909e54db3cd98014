WITH collected AS (
    SELECT 'depth' AS feed, ticker, seq, ts_p, json_array(lastupdateid) AS message FROM depth_levels
    UNION ALL SELECT 'trade', ticker, seq, ts_p, json_array(trade_id) FROM trades
    UNION ALL SELECT 'aggTrade', ticker, seq, ts_p, json_array(aggr_trade_id) FROM large_trades
    UNION ALL SELECT 'order_book', ticker, response_id, ts_p, json_array(lastupdateid)
              FROM snapshot_levels WHERE endpoint = 'rest'
    UNION ALL SELECT 'kline', ticker, seq, ts_p,
                     json_array(bar_interval, open_px, high_px, low_px, close_px, volume, ts_open, ts_close)
              FROM klines
    UNION ALL SELECT 'forceOrder', ticker, seq, ts_p,
                     json_array(side, order_type, time_in_force, avg_price, order_status, last_filled, px_00::VARCHAR,
                                qx_00::VARCHAR, filled_qty::VARCHAR, lastupdateid, ts_e)
              FROM force_orders
), marked AS (
    SELECT *, if(seq = min(seq) OVER (PARTITION BY feed, ticker, message), seq, NULL) AS kept_seq FROM collected
)
SELECT feed, ticker, ts_p::DATE AS receipt_date, count(*) AS n_rows,
       count(DISTINCT date_trunc('hour', ts_p)) AS n_batches, count(kept_seq) AS n_kept,
       min(kept_seq) AS first_seq, max(kept_seq) AS last_seq
FROM marked GROUP BY ALL
