SELECT batch_start, ticker, feed, n_rows FROM stream_ingest WHERE n_rows > 0
