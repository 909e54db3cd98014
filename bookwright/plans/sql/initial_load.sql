SELECT ticker, side, px_00, qx_00, price, quantity, lastupdateid, ts_p_text,
       strftime(ts_p, '%Y-%m-%d %H:%M:%S.%f') AS scd_from_date, '9999-12-31 23:59:59.999999' AS scd_to_date
FROM seed_levels
