WITH applied AS (
    SELECT NULL AS source_file, ticker, side, px_00, lastupdateid, qx_00, ts_e FROM seed_levels
    UNION ALL
    SELECT source_file, ticker, level_side, px_00, lastupdateid, qx_00, ts_e FROM checked_updates
    WHERE ticker IS NOT NULL AND level_side IN ('BID', 'ASK') AND px_00 IS NOT NULL AND lastupdateid IS NOT NULL
      AND ts_p IS NOT NULL AND ts_e IS NOT NULL AND (quantity IS NULL OR qx_00 IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY source_file, ticker, level_side, px_00, lastupdateid ORDER BY ts_p, qx_00 NULLS LAST, ts_e) = 1
)
SELECT ticker, side, px_00, last_value(qx_00 IGNORE NULLS) OVER w AS qx_00, lastupdateid, ts_e
FROM applied WINDOW w AS (PARTITION BY ticker, side, px_00 ORDER BY source_file NULLS FIRST, lastupdateid)
QUALIFY lead(lastupdateid) OVER w IS NULL
