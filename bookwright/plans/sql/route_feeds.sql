SELECT seq, ticker, ts_p, stream_name, token, feed, coalesce(json_type(doc, '$.data') = 'OBJECT', false) AS has_data
FROM routed_messages WHERE contains(stream_name, '@')
