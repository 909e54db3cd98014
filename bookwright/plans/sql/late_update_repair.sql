WITH differing AS (SELECT * FROM scd2_history EXCEPT SELECT * FROM update_replay),
changes AS (
    SELECT *, 'insert' AS change_type FROM differing ANTI JOIN update_replay USING (ticker, side, px_00, lastupdateid)
    UNION ALL SELECT *, 'update' FROM differing SEMI JOIN update_replay USING (ticker, side, px_00, lastupdateid)
    UNION ALL SELECT *, 'delete' FROM update_replay ANTI JOIN scd2_history USING (ticker, side, px_00, lastupdateid)
)
SELECT ticker, side, px_00, lastupdateid, change_type, qx_00, scd_from_date, scd_to_date FROM changes
