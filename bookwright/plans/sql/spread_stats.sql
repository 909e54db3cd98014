WITH lasting AS (
    SELECT *, lead(ts_e) OVER (PARTITION BY ticker ORDER BY ts_e, lastupdateid) AS ends
    FROM top_of_book QUALIFY bid_px < ask_px AND ends IS NOT NULL
), pieces AS (
    SELECT ticker, hour_start, 20000 * (ask_px - bid_px)::DOUBLE / (ask_px::DOUBLE + bid_px::DOUBLE) AS spread,
           epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts_e, hour_start)) AS micros
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', ts_e), ends, INTERVAL 1 HOUR)) AS hour_start FROM lasting)
)
SELECT ticker, hour_start, sum(micros) / 1e6 AS quoted_seconds, sum(spread * micros) / sum(micros) AS avg_spread_bps,
       max(spread) AS max_spread_bps
FROM pieces WHERE micros > 0 GROUP BY ALL
