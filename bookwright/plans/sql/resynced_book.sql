WITH newest AS (SELECT ticker, max(lastupdateid) AS id FROM clean_snapshots GROUP BY ticker),
trusted AS (
    SELECT *, 'snapshot' AS origin FROM clean_snapshots JOIN newest USING (ticker) WHERE lastupdateid = id
    UNION ALL BY NAME
    SELECT *, 'update' AS origin FROM clean_updates LEFT JOIN newest USING (ticker)
    WHERE id IS NULL OR lastupdateid > id
)
SELECT ticker, side, px_00, qx_00, lastupdateid, origin FROM trusted
QUALIFY row_number() OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid DESC, ts_p, qx_00) = 1 AND qx_00 > 0
