WITH oldest AS (
    SELECT first(response_id ORDER BY lastupdateid, response_id) AS response_id
    FROM well_formed_books WHERE endpoint = 'rest' GROUP BY ticker
), seed AS (
    SELECT ticker, side, px_00, lastupdateid, qx_00, ts_p AS starts FROM snapshot_levels JOIN oldest USING (response_id)
    QUALIFY pos = min(pos) OVER (PARTITION BY ticker, side, px_00)
), changes AS (
    SELECT * FROM (
        SELECT * FROM seed
        UNION ALL
        SELECT ticker, side, px_00, u.lastupdateid, u.qx_00, u.ts_e
        FROM depth_levels u LEFT JOIN seed s USING (ticker, side, px_00)
        WHERE coalesce(u.lastupdateid > s.lastupdateid, true)
        QUALIFY row_number() OVER (PARTITION BY ticker, side, px_00, u.lastupdateid ORDER BY seq, pos) = 1)
    QUALIFY lag(qx_00) OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid) IS DISTINCT FROM qx_00
)
SELECT ticker, side, px_00, lastupdateid, qx_00, strftime(starts, '%Y-%m-%d %H:%M:%S.%f') AS scd_from_date,
       lead(scd_from_date, 1, '9999-12-31 23:59:59.999999') OVER w AS scd_to_date
FROM changes WINDOW w AS (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid)
