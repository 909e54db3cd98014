SELECT *, strftime(ts_e AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S.%f') AS ts_e_est
FROM (SELECT seq, ticker, side, if(side = 'SELL', 'S_LIQ', 'L_LIQ') AS liq_type, px_00, qx_00, filled_qty, val_usd,
             ts_p, epoch_ms(lastupdateid) AS ts_e
      FROM force_orders)
