SELECT * FROM large_trades QUALIFY seq = min(seq) OVER (PARTITION BY ticker, aggr_trade_id)
