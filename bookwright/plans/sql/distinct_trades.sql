SELECT * FROM trades QUALIFY seq = min(seq) OVER (PARTITION BY ticker, trade_id)
