-- The versions that the newest update of their level has opened.
WITH newest AS (SELECT ticker, side, px_00, max(lastupdateid) AS lastupdateid FROM clean_updates GROUP BY ALL)
SELECT * FROM scd2_history
SEMI JOIN newest USING (ticker, side, px_00, lastupdateid)
ANTI JOIN seed_levels USING (ticker, side, px_00, lastupdateid)
