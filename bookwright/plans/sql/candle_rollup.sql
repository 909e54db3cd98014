SELECT ticker, bar_size, time_bucket(to_minutes(minutes), ts_open) AS bar_start, arg_min(open_px, ts_open) AS open_px,
       max(high_px) AS high_px, min(low_px) AS low_px, arg_max(close_px, ts_open) AS close_px, sum(volume) AS volume,
       count(*) AS n_candles, bool_and(is_closed) AND count(*) = max(minutes) AS is_complete
FROM (SELECT *, unnest(['5m', '1h', '1d']) AS bar_size, unnest([5, 60, 1440]) AS minutes FROM stream_candles)
WHERE bar_interval = '1m' GROUP BY ALL
