SELECT * FROM scd2_history WHERE scd_to_date = '9999-12-31 23:59:59.999999'
