WITH ladders AS (
    SELECT *, 'BID' AS side, (data -> 'b')::VARCHAR[][] AS ladder FROM depth_messages
    UNION ALL SELECT *, 'ASK', (data -> 'a')::VARCHAR[][] FROM depth_messages
)
SELECT seq, side, (place - 1)::INTEGER AS pos, ticker, entry[1] AS price, entry[2] AS quantity,
       price::DECIMAL(18,8) AS px_00, quantity::DECIMAL(18,8) AS qx_00, lastupdateid, ts_p, ts_e,
       strftime(ts_e AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S.%f') AS ts_e_est
FROM (SELECT * EXCLUDE (data, ladder), unnest(ladder) AS entry, generate_subscripts(ladder, 1) AS place FROM ladders)
