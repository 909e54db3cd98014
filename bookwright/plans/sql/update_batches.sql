SELECT ticker, side, lastupdateid, count(*) AS n_rows, count(DISTINCT px_00) AS n_levels FROM clean_updates GROUP BY ALL
