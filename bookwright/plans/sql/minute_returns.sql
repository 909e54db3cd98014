-- The bars right after a bar with a close above zero.
SELECT b.*, a.close_px AS previous_close,
       ((b.close_px - a.close_px)::DECIMAL(28,8) * 100000000)::BIGINT / (a.close_px::DECIMAL(28,8) * 100000000)::BIGINT
           AS change
FROM trade_bars a JOIN trade_bars b ON a.ticker = b.ticker AND b.bar_start = a.bar_start + INTERVAL 1 MINUTE
WHERE a.close_px > 0
