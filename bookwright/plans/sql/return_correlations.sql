SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_minutes,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END
           AS correlation
FROM minute_returns a JOIN minute_returns b ON a.bar_start = b.bar_start AND a.ticker < b.ticker
GROUP BY ALL HAVING count(*) >= 3
