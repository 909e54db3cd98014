SELECT DISTINCT ticker, named AS side, price::DECIMAL(18,8) AS px_00
FROM (SELECT *, unnest(['BID', 'ASK']) AS named FROM watch_levels) w
WHERE ticker IS NOT NULL AND coalesce(upper(w.side), named) = named AND regexp_full_match(price, '\d{1,10}(\.\d{1,8})?')
