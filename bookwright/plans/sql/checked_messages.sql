-- Every message of a known feed, and whether a needed field is missing or of the wrong kind.
WITH needed(feed, paths, kind) AS (
    VALUES ('depth', ['E'], 'epoch'), ('depth', ['u'], 'integer'), ('depth', ['b', 'a'], 'ladder'),
           ('trade', ['E'], 'epoch'), ('trade', ['t'], 'integer'), ('trade', ['p', 'q'], 'amount'),
           ('trade', ['m'], 'BOOLEAN'),
           ('aggTrade', ['E'], 'epoch'), ('aggTrade', ['a'], 'integer'), ('aggTrade', ['p', 'q'], 'amount'),
           ('aggTrade', ['m'], 'BOOLEAN'),
           ('kline', ['E', 'k.t', 'k.T'], 'epoch'), ('kline', ['k.i'], 'VARCHAR'),
           ('kline', ['k.o', 'k.h', 'k.l', 'k.c', 'k.v'], 'amount'),
           ('forceOrder', ['E', 'o.T'], 'epoch'), ('forceOrder', ['o.S'], 'VARCHAR'),
           ('forceOrder', ['o.p', 'o.q', 'o.z'], 'amount')
), fields AS (
    SELECT seq, kind, json_extract(doc, '$.data.' || path) AS value,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value::VARCHAR AS BIGINT) END AS whole
    FROM routed_messages JOIN (SELECT feed, unnest(paths) AS path, kind FROM needed) USING (feed)
), verdicts AS (
    SELECT seq, bool_or(coalesce(json_type(value), 'NULL') = 'NULL') AS lacks_field,
           bool_and(coalesce(CASE kind
               WHEN 'epoch' THEN whole > 0 AND whole < 4000000000000
               WHEN 'integer' THEN whole IS NOT NULL
               WHEN 'amount' THEN regexp_full_match(value, '"\d{1,10}(\.\d{1,8})?"')
               WHEN 'ladder' THEN regexp_full_match(value, '\[(\["\d{1,10}(\.\d{1,8})?","\d{1,10}(\.\d{1,8})?"\],?)*\]')
               ELSE json_type(value) = kind END, false)) AS is_well_formed
    FROM fields GROUP BY seq
)
SELECT * FROM routed_messages JOIN verdicts USING (seq)
