SELECT b.*, count(v.px_00) AS n_inserted, count(v.previous_qty) AS n_closed
FROM update_batches b LEFT JOIN (SELECT * FROM versions WHERE NOT is_seed) v USING (ticker, side, lastupdateid)
GROUP BY ALL
