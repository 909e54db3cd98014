WITH moving AS (
    SELECT ticker, bar_start, avg(close_px) OVER w AS sma_20,
           if(min(close_px) OVER w = max(close_px) OVER w, 0, stddev_pop(close_px) OVER w) AS std_20,
           max(high_px) OVER w AS high_20, min(low_px) OVER w AS low_20
    FROM trade_bars WINDOW w AS (PARTITION BY ticker ORDER BY bar_start ROWS 19 PRECEDING) QUALIFY count(*) OVER w = 20
)
SELECT ticker, bar_start, close_px, sma_20, std_20, sma_20 + 2 * std_20 AS upper_band,
       sma_20 - 2 * std_20 AS lower_band, high_20, low_20
FROM trade_bars LEFT JOIN moving USING (ticker, bar_start)
