-- The versions just before those that the newest update of their level has opened.
SELECT * FROM scd2_history SEMI JOIN scd2_insert USING (ticker, side, px_00)
QUALIFY row_number() OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid DESC) = 2
