SELECT * FROM executions WHERE feed = 'aggTrade' QUALIFY seq = min(seq) OVER (PARTITION BY ticker, aggr_trade_id)
