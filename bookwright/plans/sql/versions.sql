-- The authoritative history with instants for its dates; an open version has no end.
WITH candidates AS (
    SELECT ticker, side, px_00, lastupdateid, qx_00, ts_e, true AS is_seed FROM seed_levels
    UNION ALL
    SELECT ticker, side, px_00, u.lastupdateid, u.qx_00, u.ts_e, false
    FROM clean_updates u LEFT JOIN seed_levels s USING (ticker, side, px_00)
    WHERE s.lastupdateid IS NULL OR u.lastupdateid > s.lastupdateid
    QUALIFY row_number() OVER (PARTITION BY ticker, side, px_00, u.lastupdateid ORDER BY u.ts_p, u.qx_00, u.ts_e) = 1
), changes AS (
    SELECT *, lag(qx_00) OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid) AS previous_qty
    FROM candidates QUALIFY previous_qty IS DISTINCT FROM qx_00
)
SELECT * EXCLUDE (ts_e), ts_e AS starts,
       lead(ts_e) OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid) AS ends
FROM changes
