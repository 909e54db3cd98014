WITH stated AS (
    SELECT *, if(json_exists(doc, '$.data.E'), 'E', 'T') AS key, json_extract(doc, '$.data.' || key) AS value,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value::VARCHAR AS BIGINT) END AS millis,
           millis > 0 AND millis < 4000000000000 AS is_epoch
    FROM routed_messages WHERE doc IS NOT NULL
)
SELECT seq, ticker, if(is_epoch, epoch_ms(millis), ts_p) AS ts_e, if(is_epoch, key, 'receipt') AS time_source,
       replace(strftime(ts_e AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S.%f'), '.', ',')
           AS ts_e_est
FROM stated
