SELECT ticker, side, scd_to_date, count(*) AS n_versions FROM scd2_history GROUP BY ALL
