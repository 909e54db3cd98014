WITH events AS (
    SELECT 'trade' AS kind, ticker, ts_e, px_00::DECIMAL(19,8) * qx_00 AS worth FROM distinct_trades
    UNION ALL SELECT 'large', ticker, ts_e, px_00::DECIMAL(19,8) * qx_00 FROM distinct_large_trades
    UNION ALL SELECT 'forced', ticker, ts_e, px_00::DECIMAL(19,8) * filled_qty FROM distinct_liquidations
), days AS (
    SELECT ticker, ts_e::DATE AS trade_date,
           count(*) FILTER (kind = 'trade') AS n_trades, sum(if(kind = 'trade', worth, 0)) AS turnover,
           count(*) FILTER (kind = 'large') AS n_large, sum(if(kind = 'large', worth, 0))::DOUBLE AS large_usd,
           count(*) FILTER (kind = 'forced') AS n_liquidations,
           sum(if(kind = 'forced', worth, 0))::DOUBLE AS liquidated_usd
    FROM events GROUP BY ALL
)
SELECT ticker, trade_date, n_trades, turnover::DOUBLE AS turnover_usd, n_large, large_usd, n_liquidations,
       liquidated_usd, turnover::DOUBLE / nullif(sum(turnover) OVER w, 0)::DOUBLE AS market_share,
       row_number() OVER (w ORDER BY turnover DESC, ticker) AS turnover_rank
FROM days WINDOW w AS (PARTITION BY trade_date)
