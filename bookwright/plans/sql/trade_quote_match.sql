WITH quotes AS (
    SELECT *, bid_px::DECIMAL(20,8) + ask_px AS twice_mid
    FROM top_of_book QUALIFY lastupdateid = max(lastupdateid) OVER (PARTITION BY ticker, ts_e)
)
SELECT t.ticker, trade_id, side, px_00, t.ts_e, q.lastupdateid AS quote_id, bid_px, ask_px,
       CASE WHEN bid_px < ask_px
            THEN if(side = 'BUY', 20000, -20000) * (2 * px_00::DECIMAL(20,8) - twice_mid)::DOUBLE / twice_mid::DOUBLE
       END AS effective_bps
FROM distinct_trades t ASOF LEFT JOIN quotes q ON t.ticker = q.ticker AND t.ts_e > q.ts_e
