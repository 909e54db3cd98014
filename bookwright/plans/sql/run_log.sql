WITH stored AS (SELECT DISTINCT * FROM checked_updates)
SELECT NULL::VARCHAR AS source_file, ticker, side, lastupdateid, 'INFO' AS log_level,
       format('Processed lastupdateid {}: {} rows inserted, {} rows updated', lastupdateid, n_inserted, n_closed)
           AS message
FROM change_counts
UNION ALL
SELECT source_file, NULL, NULL, NULL, 'INFO', 'Number of rows input: ' || count(*) FROM stored GROUP BY source_file
UNION ALL
SELECT source_file, NULL, NULL, NULL, 'ERROR', 'Rejected rows: ' || count(*)
FROM stored WHERE defect IS NOT NULL GROUP BY source_file
