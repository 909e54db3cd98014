WITH batches AS (
    SELECT feed, ticker, date_trunc('hour', ts_p) AS batch_start,
           count(DISTINCT if(feed = 'order_book', seq, 0)) AS n_files, count(*) AS n_rows, sum(qty) AS total_qty,
           sum(val_usd) AS total_usd, last(px ORDER BY seq, is_ask, pos) AS last_px,
           timezone('America/New_York', timezone('UTC', arg_max(ts_p, seq))) AS local
    FROM feed_file_rows GROUP BY ALL
)
SELECT * EXCLUDE (local),
       if(feed = 'order_book', strftime(local, '%Y-%m-%d %H:%M:%S,%g'), strftime(local, '%Y-%m-%d %H:%M:%S.%f'))
           AS last_received
FROM batches
