-- The usable trade and aggregate trade messages. The worth is exact.
SELECT *, if((data ->> 'm') = 'true', 'SELL', 'BUY') AS side, data ->> 'p' AS price, data ->> 'q' AS quantity,
       price::DECIMAL(18,8) AS px_00, quantity::DECIMAL(18,8) AS qx_00, px_00::DECIMAL(19,8) * qx_00 AS worth,
       CASE WHEN json_type(data, '$.a') LIKE '%BIGINT' THEN TRY_CAST(data ->> 'a' AS BIGINT) END AS aggr_trade_id,
       strftime(ts_e AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S.%f') AS ts_e_est
FROM well_formed_messages WHERE feed IN ('trade', 'aggTrade')
