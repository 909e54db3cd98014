SELECT seq, ticker, (data ->> 't')::BIGINT AS trade_id, aggr_trade_id, side, price, quantity, px_00, qx_00,
       worth::DOUBLE AS val_usd, ts_p, ts_e, ts_e_est
FROM executions WHERE feed = 'trade'
