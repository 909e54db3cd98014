SELECT ticker, lag(trade_id) OVER w + 1 AS first_missing, trade_id - 1 AS last_missing,
       trade_id - lag(trade_id) OVER w - 1 AS n_missing, lag(ts_e) OVER w AS ts_before, ts_e AS ts_after
FROM distinct_trades WINDOW w AS (PARTITION BY ticker ORDER BY trade_id) QUALIFY n_missing > 0
