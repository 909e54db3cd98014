WITH heard AS (SELECT DISTINCT ticker, make_timestamp(epoch_us(ts_p)) AS ts_p FROM feed_messages),
silences AS (
    SELECT ticker, lag(ts_p) OVER w AS silent_from, ts_p AS silent_to,
           (epoch_us(ts_p) - epoch_us(lag(ts_p) OVER w)) / 1e6 AS silent_seconds
    FROM heard WINDOW w AS (PARTITION BY ticker ORDER BY ts_p) QUALIFY silent_seconds > 60
)
SELECT *, NOT EXISTS (SELECT 1 FROM heard WHERE ts_p > silent_from AND ts_p < silent_to) AS all_silent FROM silences
