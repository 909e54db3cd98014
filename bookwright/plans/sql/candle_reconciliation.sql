SELECT coalesce(c.ticker, b.ticker) AS ticker, coalesce(c.ts_open, b.bar_start) AS bar_start,
       CASE WHEN c.ticker IS NULL THEN 'no_candle'
            WHEN b.ticker IS NULL THEN 'no_trades'
            WHEN NOT c.is_closed THEN 'unfinished'
            WHEN c.open_px = b.open_px AND c.high_px = b.high_px AND c.low_px = b.low_px
                 AND c.close_px = b.close_px AND c.volume = b.volume THEN 'match'
            ELSE 'mismatch' END AS outcome,
       c.volume AS candle_volume, b.volume AS trade_volume, coalesce(c.volume, 0) - coalesce(b.volume, 0) AS volume_gap
FROM (SELECT * FROM stream_candles WHERE bar_interval = '1m') c
FULL JOIN trade_bars b ON c.ticker = b.ticker AND c.ts_open = b.bar_start
