SELECT * FROM liquidations QUALIFY seq = min(seq) OVER (PARTITION BY ticker, side, ts_e, px_00, filled_qty)
