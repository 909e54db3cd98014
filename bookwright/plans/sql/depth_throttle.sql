WITH kept AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, ts_p) AS window_start, first(seq ORDER BY ts_p, seq) AS seq
    FROM depth_messages GROUP BY ticker, window_start
)
SELECT ticker, window_start, side, pos, seq, lastupdateid, px_00, qx_00 FROM depth_levels JOIN kept USING (seq)
