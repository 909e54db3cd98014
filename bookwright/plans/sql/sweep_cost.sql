WITH walked AS (
    SELECT *, px_00::DECIMAL(19,8) * qx_00 AS worth,
           threshold_usd - sum(worth) OVER (PARTITION BY ticker, as_of, side ORDER BY level_rank) + worth AS wanted
    FROM books_at_marks JOIN thresholds USING (ticker) WHERE px_00 > 0 AND threshold_usd > 0
)
SELECT ticker, as_of, side, count(*) AS n_levels, arg_max(px_00, level_rank) AS worst_px,
       sum(least(worth, wanted))::DOUBLE AS filled_usd,
       filled_usd / sum(least(worth, wanted)::DOUBLE / px_00::DOUBLE) AS avg_px, bool_or(worth >= wanted) AS is_filled
FROM walked WHERE wanted > 0 GROUP BY ticker, as_of, side
