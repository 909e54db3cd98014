SELECT seq, ticker, bar_interval, open_px::DOUBLE AS open_px, high_px::DOUBLE AS high_px, low_px::DOUBLE AS low_px,
       close_px::DOUBLE AS close_px, volume::DOUBLE AS volume, ts_p, ts_open, ts_close,
       strftime(ts_open AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S.%f') AS ts_open_est,
       strftime(ts_close AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S.%f') AS ts_close_est
FROM candle_revisions
