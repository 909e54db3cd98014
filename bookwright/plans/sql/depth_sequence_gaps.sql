WITH firsts AS (SELECT * FROM depth_messages QUALIFY seq = min(seq) OVER (PARTITION BY ticker, lastupdateid))
SELECT m.ticker, m.lastupdateid, m.pu AS missing_id, m.ts_e, p.lastupdateid AS prev_id,
       epoch_ms(m.ts_e) - epoch_ms(p.ts_e) AS gap_ms
FROM firsts m ASOF JOIN firsts p ON m.ticker = p.ticker AND m.lastupdateid > p.lastupdateid
WHERE m.pu IS NOT NULL AND NOT EXISTS (SELECT 1 FROM firsts k WHERE k.ticker = m.ticker AND k.lastupdateid = m.pu)
