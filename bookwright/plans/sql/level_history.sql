SELECT *, row_number() OVER (PARTITION BY ticker, side, px_00 ORDER BY scd_to_date, lastupdateid) AS step_no
FROM scd2_history SEMI JOIN watched_levels USING (ticker, side, px_00)
