-- Each step finds, for every level, the next row in load order that acts on its open version.
WITH RECURSIVE offered AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY ticker, side, px_00 ORDER BY source_file NULLS FIRST, lastupdateid) AS turn
    FROM (SELECT NULL AS source_file, ticker, side, px_00, lastupdateid, qx_00, ts_e FROM seed_levels
          UNION ALL
          SELECT source_file, ticker, side, px_00, lastupdateid, qx_00, ts_e FROM clean_updates
          QUALIFY row_number() OVER (
              PARTITION BY source_file, ticker, side, px_00, lastupdateid ORDER BY ts_p, qx_00, ts_e) = 1)
), acted AS (
    SELECT ticker, side, px_00, turn, lastupdateid, qx_00 FROM offered WHERE turn = 1
    UNION ALL
    SELECT ticker, side, px_00, min(o.turn), arg_min(o.lastupdateid, o.turn), arg_min(o.qx_00, o.turn)
    FROM acted a JOIN offered o USING (ticker, side, px_00)
    WHERE o.turn > a.turn AND o.lastupdateid > a.lastupdateid AND o.qx_00 != a.qx_00
    GROUP BY ticker, side, px_00
)
SELECT ticker, side, px_00, lastupdateid, qx_00, strftime(ts_e, '%Y-%m-%d %H:%M:%S.%f') AS scd_from_date,
       lead(scd_from_date, 1, '9999-12-31 23:59:59.999999') OVER (PARTITION BY ticker, side, px_00 ORDER BY turn)
           AS scd_to_date
FROM offered SEMI JOIN acted USING (ticker, side, px_00, turn)
