SELECT ticker, side, count(*) AS n_versions, count(*) FILTER (ends IS NULL) AS n_open FROM versions GROUP BY ALL
