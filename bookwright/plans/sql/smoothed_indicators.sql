WITH RECURSIVE closes AS MATERIALIZED (
    SELECT ticker, bar_start, close_px::DOUBLE AS close, row_number() OVER w AS n,
           (close_px - lag(close_px) OVER w)::DOUBLE AS change
    FROM trade_bars WINDOW w AS (PARTITION BY ticker ORDER BY bar_start)
), state(ticker, bar_start, n, fast, slow, signal, gain, loss) AS (
    SELECT ticker, bar_start, n, close, close, 0::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM closes WHERE n = 1
    UNION ALL
    SELECT c.ticker, c.bar_start, c.n,
           (2 * close + 11 * fast) / 13 AS new_fast, (2 * close + 25 * slow) / 27 AS new_slow,
           (2 * (new_fast - new_slow) + 8 * signal) / 10,
           coalesce((greatest(change, 0) + 13 * gain) / 14, greatest(change, 0)),
           coalesce((greatest(-change, 0) + 13 * loss) / 14, greatest(-change, 0))
    FROM state s JOIN closes c ON c.ticker = s.ticker AND c.n = s.n + 1
)
SELECT ticker, bar_start, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal AS macd_signal,
       CASE WHEN n > 14 THEN 100 * gain / nullif(gain + loss, 0) END AS rsi_14
FROM state
