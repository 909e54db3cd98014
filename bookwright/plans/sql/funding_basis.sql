WITH firsts AS (
    SELECT *, 10000 * (mark - base)::DOUBLE / base::DOUBLE AS basis
    FROM exact_funding QUALIFY seq = min(seq) OVER (PARTITION BY ticker, ts_p)
)
SELECT ticker, date_trunc('hour', ts_p) AS hour_start, count(*) AS n_messages, avg(basis) AS avg_basis_bps,
       min(basis) AS min_basis_bps, max(basis) AS max_basis_bps, arg_max(rate, ts_p) AS last_rate,
       count(*) FILTER (rate < 0) AS n_negative
FROM firsts WHERE base > 0 GROUP BY ALL
