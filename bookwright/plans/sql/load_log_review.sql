-- Files are replayed by run and then by name. Each step finds, for every level, the next row that acts on it.
WITH RECURSIVE runs AS MATERIALIZED (
    SELECT source_file, count(defect) AS n_rejected,
           dense_rank() OVER (ORDER BY max(ts_p::DATE) FILTER (defect IS NULL) NULLS LAST)::INTEGER AS run_no
    FROM (SELECT DISTINCT * FROM checked_updates) GROUP BY source_file
), offered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker, side, px_00 ORDER BY run_no, source_file, lastupdateid) AS turn
    FROM (SELECT 0 AS run_no, NULL AS source_file, ticker, side, px_00, lastupdateid, qx_00 FROM seed_levels
          UNION ALL
          SELECT run_no, source_file, ticker, side, px_00, lastupdateid, qx_00
          FROM clean_updates JOIN runs USING (source_file)
          QUALIFY row_number() OVER (
              PARTITION BY source_file, ticker, side, px_00, lastupdateid ORDER BY ts_p, qx_00, ts_e) = 1)
), acted AS (
    SELECT ticker, side, px_00, turn, lastupdateid, qx_00 FROM offered WHERE turn = 1
    UNION ALL
    SELECT ticker, side, px_00, min(o.turn), arg_min(o.lastupdateid, o.turn), arg_min(o.qx_00, o.turn)
    FROM acted a JOIN offered o USING (ticker, side, px_00)
    WHERE o.turn > a.turn AND o.lastupdateid > a.lastupdateid AND o.qx_00 != a.qx_00
    GROUP BY ticker, side, px_00
), lines AS (
    SELECT o.source_file, count(a.qx_00) AS inserted, count(a.qx_00) FILTER (o.turn > 1) AS closed
    FROM offered o LEFT JOIN acted a USING (ticker, side, px_00, turn)
    GROUP BY o.source_file, o.ticker, o.side, o.lastupdateid
)
SELECT source_file, run_no, count(inserted) AS n_updates, count(*) FILTER (inserted = 0) AS n_idle,
       coalesce(sum(inserted), 0)::BIGINT AS n_inserted, coalesce(sum(closed), 0)::BIGINT AS n_closed, n_rejected
FROM runs LEFT JOIN lines USING (source_file) GROUP BY ALL
