-- The usable order-book responses.
WITH parsed AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM book_responses WHERE coalesce(http_status, 200) = 200)
SELECT response_id, ticker, endpoint, make_timestamp(epoch_us(ts_p)) AS ts_p,
       TRY_CAST(doc ->> '$.lastUpdateId' AS BIGINT) AS lastupdateid,
       (doc -> '$.bids')::VARCHAR[][] AS bids, (doc -> '$.asks')::VARCHAR[][] AS asks
FROM parsed
WHERE json_type(doc, '$.lastUpdateId') IN ('BIGINT', 'UBIGINT') AND lastupdateid IS NOT NULL
  AND regexp_full_match(json_extract(doc, '$.bids'), '\[(\["\d{1,10}(\.\d{1,8})?","\d{1,10}(\.\d{1,8})?"\],?)*\]')
  AND regexp_full_match(json_extract(doc, '$.asks'), '\[(\["\d{1,10}(\.\d{1,8})?","\d{1,10}(\.\d{1,8})?"\],?)*\]')
