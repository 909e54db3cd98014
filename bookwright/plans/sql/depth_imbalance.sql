WITH mids AS (
    SELECT ticker, as_of, unnest([5, 25, 100]) AS band_bps,
           (max(px_00) FILTER (side = 'BID'))::DECIMAL(30,8) + min(px_00) FILTER (side = 'ASK') AS twice_mid
    FROM books_at_marks GROUP BY ticker, as_of
), placed AS (
    SELECT *, 10000 * abs(2 * px_00::DECIMAL(30,8) - twice_mid) <= band_bps * twice_mid AS inside
    FROM books_at_marks JOIN mids USING (ticker, as_of) WHERE twice_mid IS NOT NULL
)
SELECT ticker, as_of, band_bps, twice_mid::DOUBLE / 2 AS mid_px,
       coalesce(sum(px_00::DECIMAL(19,8) * qx_00) FILTER (inside AND side = 'BID'), 0)::DOUBLE AS bid_usd,
       coalesce(sum(px_00::DECIMAL(19,8) * qx_00) FILTER (inside AND side = 'ASK'), 0)::DOUBLE AS ask_usd,
       bid_usd / nullif(bid_usd + ask_usd, 0) AS bid_share
FROM placed GROUP BY ticker, as_of, band_bps, twice_mid
