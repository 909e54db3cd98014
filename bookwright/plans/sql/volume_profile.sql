WITH prices AS (
    SELECT ticker, ts_e::DATE AS trade_date, px_00, count(*) AS n_trades,
           coalesce(sum(qx_00) FILTER (side = 'BUY'), 0) AS buy_qty,
           coalesce(sum(qx_00) FILTER (side = 'SELL'), 0) AS sell_qty, sum(qx_00) AS qty
    FROM distinct_trades GROUP BY ALL
)
SELECT * EXCLUDE (qty),
       (sum(qty) OVER (w ORDER BY px_00))::DOUBLE / nullif(sum(qty) OVER w, 0)::DOUBLE AS cum_share,
       row_number() OVER (w ORDER BY qty DESC, px_00) = 1 AS is_peak
FROM prices WINDOW w AS (PARTITION BY ticker, trade_date)
