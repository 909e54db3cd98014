WITH entries AS (
    SELECT *, 'BID' AS side, unnest(bids) AS entry, generate_subscripts(bids, 1) AS place FROM well_formed_books
    UNION ALL SELECT *, 'ASK', unnest(asks), generate_subscripts(asks, 1) FROM well_formed_books
)
SELECT response_id, side, (place - 1)::INTEGER AS pos, ticker, endpoint, entry[1] AS price, entry[2] AS quantity,
       price::DECIMAL(18,8) AS px_00, quantity::DECIMAL(18,8) AS qx_00, lastupdateid, ts_p,
       strftime(ts_p AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S,%g') AS ts_p_est
FROM entries
