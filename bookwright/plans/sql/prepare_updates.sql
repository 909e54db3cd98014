SELECT source_file, ticker, level_side AS side, price, quantity, px_00, qx_00, lastupdateid, ts_p,
       make_timestamp((epoch_us(ts_p) + 499999 + epoch_us(ts_p) // 1000000 % 2) // 1000000 * 1000000) AS ts_p_03, ts_e,
       strftime(ts_e AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S.%f') AS ts_e_est,
       strftime(ts_e AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin', '%Y-%m-%d %H:%M:%S.%f') AS ts_e_cet
FROM (SELECT DISTINCT * FROM checked_updates WHERE defect IS NULL)
