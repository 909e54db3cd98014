WITH grid AS (
    SELECT ticker, unnest(range(hour, hour + INTERVAL 1 HOUR, INTERVAL 1 MINUTE)) AS minute_start
    FROM (SELECT DISTINCT ticker, date_trunc('hour', bar_start) AS hour FROM trade_bars)
), minutes AS (
    SELECT *, minute_start + INTERVAL 1 MINUTE AS minute_end FROM grid
), quoted AS (
    SELECT * FROM top_of_book QUALIFY lastupdateid = max(lastupdateid) OVER (PARTITION BY ticker, ts_e)
), funded AS (
    SELECT * FROM exact_funding QUALIFY seq = min(seq) OVER (PARTITION BY ticker, ts_p)
), liquidated AS (
    SELECT ticker, date_trunc('minute', ts_e) AS minute_start, sum(val_usd) AS usd
    FROM distinct_liquidations GROUP BY ALL
)
SELECT m.ticker, m.minute_start, coalesce(b.n_trades, 0) AS n_trades, coalesce(b.volume, 0) AS volume,
       coalesce(b.buy_volume, 0) AS buy_volume, c.close_px, q.bid_px, q.ask_px, q.ts_e AS quote_time,
       f.mark AS mark_px, f.rate AS funding_rate, f.ts_p AS funding_time, coalesce(l.usd, 0) AS liquidated_usd
FROM minutes m
LEFT JOIN trade_bars b ON b.ticker = m.ticker AND b.bar_start = m.minute_start
LEFT JOIN liquidated l ON l.ticker = m.ticker AND l.minute_start = m.minute_start
ASOF LEFT JOIN trade_bars c ON c.ticker = m.ticker AND m.minute_end > c.bar_start
ASOF LEFT JOIN quoted q ON q.ticker = m.ticker AND m.minute_end > q.ts_e
ASOF LEFT JOIN funded f ON f.ticker = m.ticker AND m.minute_end > f.ts_p
