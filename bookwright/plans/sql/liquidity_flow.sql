SELECT ticker, side, date_trunc('minute', starts) AS minute_start, count(*) AS n_changes,
       sum(greatest(qx_00 - previous_qty, 0)) AS added_qty, sum(greatest(previous_qty - qx_00, 0)) AS removed_qty,
       count(*) FILTER (previous_qty = 0) AS n_refilled, count(*) FILTER (qx_00 = 0) AS n_emptied
FROM versions WHERE previous_qty IS NOT NULL GROUP BY ALL
