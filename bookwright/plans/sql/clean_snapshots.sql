SELECT * REPLACE (upper(side) AS side), price::DECIMAL(18,8) AS px_00, quantity::DECIMAL(18,8) AS qx_00, ts_p AS ts_e
FROM l2_snapshots
WHERE ticker IS NOT NULL AND ts_p IS NOT NULL AND lastupdateid IS NOT NULL AND upper(side) IN ('BID', 'ASK')
  AND regexp_full_match(price, '\d{1,10}(\.\d{1,8})?') AND regexp_full_match(quantity, '\d{1,10}(\.\d{1,8})?')
