SELECT seq, ticker, aggr_trade_id, side, px_00, qx_00, worth::DOUBLE AS val_usd, ts_p, ts_e, ts_e_est
FROM executions JOIN thresholds USING (ticker) WHERE feed = 'aggTrade' AND worth >= threshold_usd
