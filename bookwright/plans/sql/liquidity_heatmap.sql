WITH hours AS (SELECT DISTINCT ticker, date_trunc('hour', starts) AS hour_start FROM versions),
covered AS (
    SELECT *, epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(starts, hour_start)) AS micros
    FROM versions JOIN hours USING (ticker) WHERE qx_00 > 0
)
SELECT ticker, side, px_00, hour_start, sum(qx_00::DOUBLE * micros) / 3.6e9 AS avg_qty, max(qx_00) AS max_qty,
       count(*) AS n_versions
FROM covered WHERE micros > 0 GROUP BY ALL
