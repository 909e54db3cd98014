SELECT log_level, count(*) AS n_rows, make_timestamp(epoch_us(min(log_time))) AS first_time,
       make_timestamp(epoch_us(max(log_time))) AS last_time
FROM run_logs GROUP BY log_level
