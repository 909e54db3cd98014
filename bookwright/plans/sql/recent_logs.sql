WITH listed AS (
    (SELECT 'last' AS list_name, * FROM run_logs ORDER BY log_id DESC LIMIT 1)
    UNION ALL
    (SELECT 'files', * FROM run_logs WHERE starts_with(message, 'READING-IN: l2_') ORDER BY log_id DESC LIMIT 10)
    UNION ALL
    (SELECT 'errors', * FROM run_logs WHERE log_level = 'ERROR' ORDER BY log_id DESC LIMIT 10)
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY log_id DESC))::INTEGER AS recency, log_id,
       make_timestamp(epoch_us(log_time)) AS log_time, log_level, p_db_ver, message
FROM listed
