SELECT seq, ticker, data ->> '$.o.S' AS side,
       CASE WHEN json_type(data, '$.o.o') = 'VARCHAR' THEN data ->> '$.o.o' END AS order_type,
       CASE WHEN json_type(data, '$.o.f') = 'VARCHAR' THEN data ->> '$.o.f' END AS time_in_force,
       CASE WHEN json_type(data, '$.o.ap') = 'VARCHAR' THEN data ->> '$.o.ap' END AS avg_price,
       CASE WHEN json_type(data, '$.o.X') = 'VARCHAR' THEN data ->> '$.o.X' END AS order_status,
       CASE WHEN json_type(data, '$.o.l') = 'VARCHAR' THEN data ->> '$.o.l' END AS last_filled,
       (data ->> '$.o.p')::DECIMAL(18,8) AS px_00, (data ->> '$.o.q')::DECIMAL(18,8) AS qx_00,
       (data ->> '$.o.z')::DECIMAL(18,8) AS filled_qty, (px_00::DECIMAL(19,8) * filled_qty)::DOUBLE AS val_usd,
       (data ->> '$.o.T')::BIGINT AS lastupdateid, ts_p, ts_e,
       strftime(ts_e AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S.%f') AS ts_e_est
FROM well_formed_messages WHERE feed = 'forceOrder'
