SELECT seq, ticker, mark::DOUBLE AS mark_price, base::DOUBLE AS index_price, rate::DOUBLE AS funding_rate, ts_p
FROM exact_funding
