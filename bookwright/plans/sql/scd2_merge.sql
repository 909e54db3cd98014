WITH marked AS (SELECT *, ts_p::DATE = max(ts_p::DATE) OVER () AS in_batch FROM clean_updates),
firsts AS (
    SELECT ticker, side, px_00, lastupdateid, qx_00, ts_e, in_batch FROM marked
    QUALIFY row_number() OVER (PARTITION BY in_batch, ticker, side, px_00, lastupdateid ORDER BY ts_p, qx_00, ts_e) = 1
), stored AS (
    SELECT * FROM (
        SELECT ticker, side, px_00, lastupdateid, qx_00, ts_e, false AS in_batch FROM seed_levels
        UNION ALL
        SELECT u.* FROM firsts u LEFT JOIN seed_levels s USING (ticker, side, px_00)
        WHERE NOT in_batch AND coalesce(u.lastupdateid > s.lastupdateid, true))
    QUALIFY lag(qx_00) OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid) IS DISTINCT FROM qx_00
), in_force AS (
    SELECT * FROM stored QUALIFY lastupdateid = max(lastupdateid) OVER (PARTITION BY ticker, side, px_00)
), merged AS (
    SELECT * FROM (
        SELECT * FROM in_force
        UNION ALL
        SELECT u.* FROM firsts u LEFT JOIN in_force s USING (ticker, side, px_00)
        WHERE u.in_batch AND coalesce(u.lastupdateid > s.lastupdateid, true))
    QUALIFY lag(qx_00) OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid) IS DISTINCT FROM qx_00
)
SELECT ticker, side, px_00, lastupdateid, if(in_batch, 'insert', 'close') AS change_type, qx_00,
       strftime(ts_e, '%Y-%m-%d %H:%M:%S.%f') AS scd_from_date,
       lead(scd_from_date, 1, '9999-12-31 23:59:59.999999') OVER w AS scd_to_date
FROM merged WINDOW w AS (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid)
QUALIFY in_batch OR lead(lastupdateid) OVER w IS NOT NULL
