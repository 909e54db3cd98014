SELECT file_format, ticker, side, count(*) AS n_rows, count(*) FILTER (ends IS NULL) AS n_open,
       sum(px_00) AS total_px, sum(qx_00) AS total_qty,
       strftime(min(starts), '%Y-%m-%d %H:%M:%S.%f') AS first_from,
       strftime(max(starts), '%Y-%m-%d %H:%M:%S.%f') AS last_from
FROM (SELECT *, unnest(['feather', 'csv']) AS file_format FROM versions) GROUP BY ALL
