-- The usable funding messages with exact values.
SELECT seq, ticker, (doc ->> 'Mark Price')::DECIMAL(18,8) AS mark, (doc ->> 'Index Price')::DECIMAL(18,8) AS base,
       (doc ->> 'Funding Rate')::DECIMAL(18,8) AS rate, make_timestamp(epoch_us(ts_p)) AS ts_p
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM funding_messages)
WHERE regexp_full_match(json_extract(doc, 'Mark Price'), '"\d{1,10}(\.\d{1,8})?"')
  AND regexp_full_match(json_extract(doc, 'Index Price'), '"\d{1,10}(\.\d{1,8})?"')
  AND regexp_full_match(json_extract(doc, 'Funding Rate'), '"-?\d{1,10}(\.\d{1,8})?"')
