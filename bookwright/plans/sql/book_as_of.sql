SELECT ticker, as_of, side, level_rank::INTEGER AS level_rank, px_00, qx_00, lastupdateid
FROM books_at_marks WHERE level_rank <= 20
