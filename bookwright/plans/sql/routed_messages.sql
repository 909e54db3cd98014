-- Every message with its parsed payload, if that is an object, and its feed.
SELECT seq, ticker, make_timestamp(epoch_us(ts_p)) AS ts_p, payload, doc,
       CASE WHEN json_type(doc, '$.stream') = 'VARCHAR' THEN doc ->> '$.stream' END AS stream_name,
       string_split(stream_name, '@')[2] AS token,
       [name FOR name IN ['depth', 'trade', 'aggTrade', 'kline', 'forceOrder'] IF contains(token, name)][1] AS feed
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS doc
      FROM feed_messages)
