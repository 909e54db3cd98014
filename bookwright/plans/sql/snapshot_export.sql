SELECT response_id, ticker, lastupdateid, count(*) FILTER (side = 'BID') AS n_bids,
       count(*) FILTER (side = 'ASK') AS n_asks, sum(qx_00) AS total_qty, count(*) AS csv_rows, sum(qx_00) AS csv_qty
FROM snapshot_levels WHERE endpoint = 'rest' GROUP BY ALL
