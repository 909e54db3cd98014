-- All live levels at every five-minute mark, ranked from the best price.
WITH marks AS (
    SELECT DISTINCT ticker, time_bucket(INTERVAL 5 MINUTES, starts) + INTERVAL 5 MINUTES AS as_of FROM versions
), held AS (
    SELECT ticker, side, px_00, as_of, arg_max(qx_00, lastupdateid) AS qx_00, max(lastupdateid) AS lastupdateid
    FROM versions JOIN marks USING (ticker) WHERE starts < as_of GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY ticker, as_of, side ORDER BY if(side = 'BID', -px_00, px_00)) AS level_rank
FROM held WHERE qx_00 > 0
