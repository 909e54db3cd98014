SELECT ticker, side, price, quantity, lastupdateid,
       strftime(eastern, '%Y-%m-%d %H:%M:%S.%f') || if(ts_p - eastern = INTERVAL 4 HOURS, '|EDT-0400', '|EST-0500')
           AS ts_p_text,
       epoch_ms(ts_e) AS timestampevent
FROM (SELECT *, ts_p AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS eastern FROM depth_levels)
