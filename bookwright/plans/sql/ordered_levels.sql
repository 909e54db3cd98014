SELECT ticker, side, px_00, qx_00, lastupdateid,
       row_number() OVER (PARTITION BY ticker, side ORDER BY px_00) AS price_rank,
       sum(qx_00) OVER (PARTITION BY ticker, side ORDER BY if(side = 'BID', -px_00, px_00)) AS depth_qty
FROM open_versions
