SELECT * REPLACE (upper(side) AS side) FROM l2_updates WHERE upper(side) IN ('BID', 'ASK')
