SELECT ticker, side, px_00, lastupdateid, qx_00, scd_from_date, scd_to_date FROM initial_load
