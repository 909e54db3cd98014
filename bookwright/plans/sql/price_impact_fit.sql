WITH samples AS (
    SELECT ticker, 10000 * change AS y,
           ((buy_volume + buy_volume - volume)::DECIMAL(20,8) * previous_close)::DOUBLE / 1e6 AS x
    FROM minute_returns
), lines AS (
    SELECT ticker, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
    FROM samples GROUP BY ticker HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT * FROM (SELECT ticker, count(*) AS n_samples FROM samples GROUP BY ticker) LEFT JOIN lines USING (ticker)
