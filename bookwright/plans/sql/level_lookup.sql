SELECT ticker, side, px_00, coalesce(s.n, 0) AS n_snapshot_rows, coalesce(u.n, 0) AS n_update_rows, first_id, last_id,
       b.qx_00 AS book_qty, b.lastupdateid AS book_id
FROM watched_levels
LEFT JOIN (SELECT ticker, side, px_00, count(*) AS n FROM clean_snapshots GROUP BY ALL) s USING (ticker, side, px_00)
LEFT JOIN (SELECT ticker, side, px_00, count(*) AS n, min(lastupdateid) AS first_id, max(lastupdateid) AS last_id
           FROM clean_updates GROUP BY ALL) u USING (ticker, side, px_00)
LEFT JOIN book_upsert b USING (ticker, side, px_00)
