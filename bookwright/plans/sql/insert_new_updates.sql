WITH offered AS (
    SELECT *, source_file = min(source_file) OVER (PARTITION BY ticker, side, px_00, lastupdateid) AS is_new
    FROM clean_updates
    QUALIFY row_number() OVER (PARTITION BY source_file, ticker, side, px_00, lastupdateid ORDER BY ts_p, qx_00) = 1
)
SELECT source_file, count(*) AS n_offered, count(*) FILTER (is_new) AS n_inserted,
       count(*) FILTER (NOT is_new) AS n_skipped, coalesce(sum(qx_00) FILTER (is_new), 0) AS inserted_qty
FROM offered GROUP BY source_file
