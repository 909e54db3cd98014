SELECT source_file, ticker, side, px_00, qx_00, price, quantity, lastupdateid, ts_p,
       strftime(eastern, '%Y-%m-%d %H:%M:%S.%f') || if(ts_p - eastern = INTERVAL 4 HOURS, '|EDT-0400', '|EST-0500')
           AS ts_p_text
FROM (SELECT *, ts_p AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS eastern FROM clean_snapshots)
