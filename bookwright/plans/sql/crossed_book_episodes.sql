WITH marked AS (
    SELECT *, coalesce(bid_px >= ask_px, false) AS is_crossed, sum((NOT is_crossed)::INTEGER) OVER w AS run,
           lead(lastupdateid) OVER w AS next_id, lead(ts_e) OVER w AS next_time
    FROM top_of_book WINDOW w AS (PARTITION BY ticker ORDER BY lastupdateid)
)
SELECT ticker, min(lastupdateid) AS start_id, arg_min(ts_e, lastupdateid) AS start_time,
       last(next_id ORDER BY lastupdateid) AS end_id, last(next_time ORDER BY lastupdateid) AS end_time,
       count(*) AS n_quotes, max(bid_px - ask_px)::DECIMAL(18,8) AS max_overlap
FROM marked WHERE is_crossed GROUP BY ticker, run
