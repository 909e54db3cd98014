SELECT ticker, date_trunc('minute', ts_e) - to_minutes(back) AS window_start, count(*) AS n_trades,
       sum(if(side = 'BUY', val_usd, 0)) AS buy_usd, sum(if(side = 'SELL', val_usd, 0)) AS sell_usd,
       sum(val_usd) / nullif(sum(qx_00), 0)::DOUBLE AS vwap
FROM (SELECT *, unnest(range(5)) AS back FROM distinct_trades) GROUP BY ALL
