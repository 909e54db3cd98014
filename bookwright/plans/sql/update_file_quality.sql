SELECT source_file, count(*) AS n_rows,
       count(*) - count(DISTINCT (ticker, side, price, quantity, ts_p_text, lastupdateid, timestampevent)) AS n_repeats,
       count(*) FILTER (defect = 'null_value') AS n_null, count(*) FILTER (defect = 'bad_side') AS n_bad_side,
       count(*) FILTER (defect = 'bad_amount') AS n_bad_amount, count(*) FILTER (defect = 'bad_time') AS n_bad_time,
       count(*) FILTER (defect IS NULL) AS n_good,
       min(lastupdateid) FILTER (defect IS NULL) AS min_id, max(lastupdateid) FILTER (defect IS NULL) AS max_id
FROM checked_updates GROUP BY source_file
