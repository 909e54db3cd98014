SELECT ticker, side, px_00, lastupdateid, qx_00, strftime(starts, '%Y-%m-%d %H:%M:%S.%f') AS scd_from_date,
       coalesce(strftime(ends, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 23:59:59.999999') AS scd_to_date
FROM versions
