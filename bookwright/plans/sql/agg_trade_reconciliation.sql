SELECT a.ticker, a.aggr_trade_id, a.qx_00, CASE WHEN l >= f THEN l - f + 1 END AS n_expected,
       count(t.seq) AS n_found, coalesce(sum(t.qx_00), 0) AS found_qty,
       CASE WHEN n_expected IS NULL THEN 'no_range'
            WHEN n_found < n_expected THEN 'incomplete'
            WHEN found_qty != a.qx_00 OR bool_or(t.px_00 != a.px_00) THEN 'mismatch'
            ELSE 'match' END AS outcome
FROM aggregate_ranges a LEFT JOIN distinct_trades t ON t.ticker = a.ticker AND t.trade_id BETWEEN f AND l
GROUP BY a.ticker, a.aggr_trade_id, a.qx_00, f, l
