SELECT 'depth' AS feed, ticker, seq, side = 'ASK' AS is_ask, pos, px_00::DOUBLE AS px, qx_00::DOUBLE AS qty,
       NULL::DOUBLE AS val_usd, lastupdateid, ts_p, ts_e
FROM depth_levels
UNION ALL SELECT 'order_book', ticker, response_id, side = 'ASK', pos, px_00, qx_00, NULL, lastupdateid, ts_p, NULL
          FROM snapshot_levels WHERE endpoint = 'rest'
UNION ALL SELECT 'trade', ticker, seq, false, 0, px_00, qx_00, val_usd, NULL, ts_p, ts_e FROM trades
UNION ALL SELECT 'aggTrade', ticker, seq, false, 0, px_00, qx_00, val_usd, NULL, ts_p, ts_e FROM large_trades
UNION ALL SELECT 'kline', ticker, seq, false, 0, close_px, volume, NULL, NULL, ts_p, ts_open FROM klines
UNION ALL SELECT 'forceOrder', ticker, seq, false, 0, px_00, qx_00, val_usd, lastupdateid, ts_p, ts_e FROM force_orders
