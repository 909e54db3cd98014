-- The usable messages with their data and event time.
SELECT seq, ticker, ts_p, feed, doc -> '$.data' AS data, epoch_ms((doc ->> '$.data.E')::BIGINT) AS ts_e
FROM checked_messages WHERE is_well_formed
