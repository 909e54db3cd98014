SELECT ticker, n_sides, count(*) AS n_ids
FROM (SELECT ticker, count(DISTINCT side)::INTEGER AS n_sides FROM book_upsert GROUP BY ticker, lastupdateid)
GROUP BY ALL
