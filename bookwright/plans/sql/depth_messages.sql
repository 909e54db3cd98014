-- The usable depth messages with their ids and sizes.
SELECT *, (data ->> 'u')::BIGINT AS lastupdateid,
       CASE WHEN json_type(data, '$.pu') LIKE '%BIGINT' THEN TRY_CAST(data ->> 'pu' AS BIGINT) END AS pu,
       (json_array_length(data, '$.b') + json_array_length(data, '$.a'))::BIGINT AS n_levels
FROM well_formed_messages WHERE feed = 'depth'
