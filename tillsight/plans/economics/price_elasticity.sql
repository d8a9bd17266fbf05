-- uses: sold
SELECT stock_code, count(*)::INT AS n_weeks, min(price) / 1e4 AS min_price,
       max(price) / 1e4 AS max_price,
       CASE WHEN n_weeks < 8 THEN 'insufficient_data'
            WHEN 100 * max(price) < 101 * min(price) THEN 'steady_price' ELSE 'ok' END AS status,
       CASE WHEN status <> 'ok' THEN NULL WHEN min(units) = max(units) THEN 0
            ELSE regr_slope(ln(units), ln(price)) END AS elasticity,
       CASE WHEN status <> 'ok' THEN NULL WHEN min(units) = max(units) THEN 0
            ELSE corr(ln(units), ln(price)) ** 2 END AS r_squared
FROM (
    SELECT stock_code, sum(quantity) AS units, round_even(sum(ticks) / sum(quantity), 0) AS price
    FROM sold GROUP BY stock_code, date - day_of_week
)
GROUP BY stock_code
