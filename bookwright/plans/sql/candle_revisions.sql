-- The usable candle messages with exact values.
SELECT seq, ticker, ts_p, ts_e, data ->> '$.k.i' AS bar_interval,
       (data ->> '$.k.o')::DECIMAL(18,8) AS open_px, (data ->> '$.k.h')::DECIMAL(18,8) AS high_px,
       (data ->> '$.k.l')::DECIMAL(18,8) AS low_px, (data ->> '$.k.c')::DECIMAL(18,8) AS close_px,
       (data ->> '$.k.v')::DECIMAL(18,8) AS volume, coalesce((data -> '$.k.x')::VARCHAR = 'true', false) AS is_closed,
       epoch_ms((data ->> '$.k.t')::BIGINT) AS ts_open, epoch_ms((data ->> '$.k.T')::BIGINT) AS ts_close
FROM well_formed_messages WHERE feed = 'kline'
