SELECT ticker, side, px_00, qx_00, lastupdateid, ts_e
FROM (SELECT *, 0 AS origin FROM seed_levels UNION ALL BY NAME SELECT *, 1 AS origin FROM clean_updates)
QUALIFY row_number() OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid DESC, origin, ts_p, qx_00, ts_e) = 1
