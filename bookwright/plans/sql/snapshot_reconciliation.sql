WITH stated AS (
    SELECT ticker, side, px_00, lastupdateid, qx_00 FROM clean_snapshots
    QUALIFY row_number() OVER (PARTITION BY ticker, side, px_00, lastupdateid ORDER BY ts_p, qx_00) = 1
        AND lastupdateid > min(lastupdateid) OVER (PARTITION BY ticker)
), spans AS (
    SELECT ticker, side, lastupdateid, min(px_00) AS low, max(px_00) AS high FROM stated GROUP BY ALL
), replayed AS (
    SELECT ticker, side, px_00, s.lastupdateid, arg_max(qx_00, v.lastupdateid) AS qx_00
    FROM spans s JOIN versions v USING (ticker, side)
    WHERE v.lastupdateid <= s.lastupdateid AND px_00 BETWEEN low AND high GROUP BY ALL
), compared AS (
    SELECT ticker, lastupdateid, side, coalesce(s.qx_00, 0) AS theirs, coalesce(r.qx_00, 0) AS ours
    FROM stated s FULL JOIN replayed r USING (ticker, side, px_00, lastupdateid)
)
SELECT ticker, lastupdateid, side, count(*) FILTER (theirs > 0 AND ours = theirs) AS n_equal,
       count(*) FILTER (theirs > 0 AND ours > 0 AND ours != theirs) AS n_differ,
       count(*) FILTER (theirs > 0 AND ours = 0) AS n_missing, count(*) FILTER (theirs = 0 AND ours > 0) AS n_extra
FROM compared GROUP BY ALL
