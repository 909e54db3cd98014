WITH bars AS (
    SELECT ticker, date_trunc('minute', ts_e) AS bar_start, first(px_00 ORDER BY ts_e, trade_id) AS open_px,
           max(px_00) AS high_px, min(px_00) AS low_px, last(px_00 ORDER BY ts_e, trade_id) AS close_px,
           count(*) AS n_trades, sum(qx_00) AS volume, coalesce(sum(qx_00) FILTER (side = 'BUY'), 0) AS buy_volume,
           sum(val_usd) AS turnover_usd
    FROM distinct_trades GROUP BY ALL
)
SELECT *, turnover_usd / nullif(volume, 0)::DOUBLE AS vwap,
       sum(buy_volume + buy_volume - volume) OVER (PARTITION BY ticker ORDER BY bar_start) AS cum_delta
FROM bars
