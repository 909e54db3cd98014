SELECT ticker, starts::DATE AS from_date, count(*) AS n_versions, count(DISTINCT (side, px_00)) AS n_levels,
       count(*) FILTER (ends IS NULL) AS n_book_rows, min(lastupdateid) AS min_id, max(lastupdateid) AS max_id,
       sum(qx_00) AS total_qty
FROM versions GROUP BY ALL
