SELECT m.seq, m.ticker, m.ts_p,
       CASE WHEN m.doc IS NULL THEN 'bad_json'
            WHEN m.token IS NULL THEN 'bad_stream'
            WHEN lacks_field THEN 'missing_field'
            WHEN NOT is_well_formed THEN 'bad_value'
            WHEN m.feed = 'aggTrade' AND t.ticker IS NULL THEN 'no_threshold' END AS reason,
       m.payload
FROM routed_messages m LEFT JOIN checked_messages j USING (seq) LEFT JOIN thresholds t ON t.ticker = m.ticker
WHERE reason IS NOT NULL
