SELECT checked_table, ticker, side, px_00, key_time, count(*) AS n_rows,
       min(lastupdateid) AS min_id, max(lastupdateid) AS max_id
FROM (SELECT 'history' AS checked_table, ticker, side, px_00, starts AS key_time, lastupdateid FROM versions
      UNION ALL SELECT 'updates', ticker, side, px_00, ts_p, lastupdateid FROM prepare_updates)
GROUP BY ALL HAVING count(*) > 1
