SELECT ticker, side, px_00, 'history' AS found_in, lastupdateid, qx_00, scd_from_date AS from_time,
       scd_to_date AS to_time,
       row_number() OVER (PARTITION BY ticker, side, px_00 ORDER BY scd_to_date, lastupdateid) AS step_no
FROM update_replay SEMI JOIN watched_levels USING (ticker, side, px_00)
UNION ALL
SELECT ticker, side, px_00, 'book', lastupdateid, qx_00, strftime(ts_e, '%Y-%m-%d %H:%M:%S.%f'), NULL, NULL
FROM book_upsert SEMI JOIN watched_levels USING (ticker, side, px_00)
