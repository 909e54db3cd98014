WITH history AS (
    SELECT ticker, side, count(*) AS n_versions, count(*) FILTER (is_open) AS n_open,
           count(*) FILTER (is_open AND qx_00 = 0) AS n_open_zero, count(DISTINCT scd_to_date) AS n_close_times,
           count(*) FILTER (scd_to_date = scd_from_date) AS n_zero_length,
           count(*) FILTER (scd_to_date < scd_from_date) AS n_backward
    FROM (SELECT *, scd_to_date = '9999-12-31 23:59:59.999999' AS is_open FROM update_replay) GROUP BY ALL
), book AS (
    SELECT ticker, side, count(*) AS n_book_levels, count(*) FILTER ((b.qx_00 = h.qx_00) IS NOT TRUE) AS n_drifted
    FROM book_upsert b
    LEFT JOIN (SELECT * FROM update_replay WHERE scd_to_date = '9999-12-31 23:59:59.999999') h
        USING (ticker, side, px_00)
    GROUP BY ALL
)
SELECT ticker, side, coalesce(COLUMNS('^n_.*'), 0) AS '\0' FROM history FULL JOIN book USING (ticker, side)
