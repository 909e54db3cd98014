WITH steps AS (SELECT ticker, lastupdateid, max(starts) AS ts_e FROM versions GROUP BY ALL),
live AS (
    SELECT *, lead(lastupdateid, 1, 9223372036854775807) OVER (PARTITION BY ticker, side, px_00 ORDER BY lastupdateid)
               AS closed_by
    FROM versions QUALIFY qx_00 > 0
), quotes AS (
    SELECT s.*,
           max(px_00) FILTER (side = 'BID') AS bid_px, arg_max(qx_00, px_00) FILTER (side = 'BID') AS bid_qty,
           min(px_00) FILTER (side = 'ASK') AS ask_px, arg_min(qx_00, px_00) FILTER (side = 'ASK') AS ask_qty
    FROM steps s
    LEFT JOIN live v ON v.ticker = s.ticker AND v.lastupdateid <= s.lastupdateid AND s.lastupdateid < v.closed_by
    GROUP BY ALL
)
SELECT * FROM quotes
QUALIFY lag([bid_px, bid_qty, ask_px, ask_qty]) OVER (PARTITION BY ticker ORDER BY lastupdateid)
        IS DISTINCT FROM [bid_px, bid_qty, ask_px, ask_qty]
