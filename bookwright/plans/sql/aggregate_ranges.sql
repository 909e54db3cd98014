-- Each aggregate trade once, with its first and last trade id.
SELECT *, CASE WHEN json_type(data, '$.f') LIKE '%BIGINT' THEN TRY_CAST(data ->> 'f' AS BIGINT) END AS f,
       CASE WHEN json_type(data, '$.l') LIKE '%BIGINT' THEN TRY_CAST(data ->> 'l' AS BIGINT) END AS l
FROM distinct_aggregate_trades
