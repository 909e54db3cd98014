WITH marked AS (
    SELECT *, px_00::DECIMAL(19,8) * qx_00 >= threshold_usd AS is_large,
           sum((NOT is_large)::INTEGER) OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid) AS run
    FROM versions JOIN thresholds USING (ticker)
), walls AS (
    SELECT ticker, side, px_00, min(lastupdateid) AS start_id, arg_min(starts, lastupdateid) AS start_time,
           last(ends ORDER BY lastupdateid) AS end_time, count(*) AS n_versions, max(qx_00) AS peak_qty
    FROM marked WHERE is_large GROUP BY ticker, side, px_00, run
)
SELECT w.*, coalesce(sum(t.qx_00), 0) AS traded_qty
FROM walls w LEFT JOIN distinct_trades t
  ON t.ticker = w.ticker AND t.px_00 = w.px_00 AND t.ts_e BETWEEN start_time AND coalesce(end_time, 'infinity')
GROUP BY ALL
