WITH entries AS (
    SELECT *, make_timestamp(epoch_us(log_time)) AS written,
           count(*) FILTER (message = 'run started') OVER (PARTITION BY p_db_ver ORDER BY log_id) AS run,
           regexp_extract(message, '^Processed lastupdateid \d+: (\d{1,9}) rows inserted, (\d{1,9}) rows updated$',
                          ['inserted', 'closed']) AS counts
    FROM run_logs WHERE p_db_ver IS NOT NULL
)
SELECT p_db_ver, min(log_id) AS first_log_id, min(written) AS start_time, max(written) AS end_time,
       count(*) FILTER (starts_with(message, 'READING-IN: ')) AS n_files,
       coalesce(sum(TRY_CAST(counts.inserted AS BIGINT)), 0)::BIGINT AS n_inserted,
       coalesce(sum(TRY_CAST(counts.closed AS BIGINT)), 0)::BIGINT AS n_closed,
       count(*) FILTER (log_level = 'ERROR') AS n_errors, count(*) FILTER (message = 'run finished') > 0 AS finished
FROM entries GROUP BY p_db_ver, run
