WITH marked AS (
    SELECT *, coalesce(ts_e >= lag(ts_e) OVER (PARTITION BY ticker ORDER BY ts_e) + INTERVAL 60 SECONDS, true) AS begins
    FROM distinct_liquidations
)
SELECT ticker, min(ts_e) AS start_time, max(ts_e) AS end_time, count(*) AS n_liquidations, sum(val_usd) AS total_usd,
       sum(if(liq_type = 'S_LIQ', val_usd, 0)) AS sell_usd, min(px_00) AS low_px, max(px_00) AS high_px
FROM (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY ticker ORDER BY ts_e) AS run FROM marked)
GROUP BY ticker, run
