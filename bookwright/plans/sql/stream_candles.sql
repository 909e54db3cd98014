SELECT ticker, bar_interval, ts_open, open_px, high_px, low_px, close_px, volume, is_closed,
       count(*) OVER (PARTITION BY ticker, bar_interval, ts_open) AS n_messages
FROM candle_revisions
QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval, ts_open ORDER BY is_closed DESC, ts_e DESC, seq) = 1
