-- Each later snapshot restates every known level within its prices, with zero for those that it omits.
WITH stated AS (
    SELECT ticker, side, px_00, lastupdateid, qx_00, ts_e FROM clean_snapshots
    QUALIFY row_number() OVER (PARTITION BY ticker, side, px_00, lastupdateid ORDER BY ts_p, qx_00) = 1
        AND lastupdateid > min(lastupdateid) OVER (PARTITION BY ticker)
), spans AS (
    SELECT ticker, side, lastupdateid, min(px_00) AS low, max(px_00) AS high, min(ts_e) AS ts_e FROM stated GROUP BY ALL
), offered AS (
    SELECT ticker, side, px_00, lastupdateid, qx_00, ts_e, ts_p, 0 AS standing FROM seed_levels
    UNION ALL SELECT *, ts_e, 0 FROM stated
    UNION ALL
    SELECT ticker, side, px_00, u.lastupdateid, u.qx_00, u.ts_e, u.ts_p, 1
    FROM clean_updates u LEFT JOIN seed_levels s USING (ticker, side, px_00)
    WHERE coalesce(u.lastupdateid > s.lastupdateid, true)
), firsts AS (
    SELECT * EXCLUDE (ts_p) FROM offered
    QUALIFY row_number() OVER (PARTITION BY ticker, side, px_00, lastupdateid ORDER BY standing, ts_p, qx_00, ts_e) = 1
), completed AS (
    SELECT * FROM (
        SELECT * FROM firsts
        UNION ALL
        SELECT DISTINCT ticker, side, px_00, s.lastupdateid, 0, s.ts_e, 2
        FROM firsts JOIN spans s USING (ticker, side) WHERE px_00 BETWEEN low AND high)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, side, px_00, lastupdateid ORDER BY standing > 0, qx_00 > 0, standing) = 1
), changes AS (
    SELECT * FROM (
        SELECT * FROM completed QUALIFY min(standing) OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid) < 2)
    QUALIFY lag(qx_00) OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid) IS DISTINCT FROM qx_00
)
SELECT ticker, side, px_00, lastupdateid, qx_00, strftime(ts_e, '%Y-%m-%d %H:%M:%S.%f') AS scd_from_date,
       lead(scd_from_date, 1, '9999-12-31 23:59:59.999999') OVER w AS scd_to_date
FROM changes WINDOW w AS (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid)
