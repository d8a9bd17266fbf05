-- uses: sold
SELECT stock_code, description, sum(quantity)::BIGINT AS total_units,
       sum(ticks) / 1e4 AS total_revenue, count(DISTINCT date)::INT AS n_days_active,
       round_even(100 * total_units / n_days_active, 0) / 100 AS avg_daily_units,
       round_even(sum(ticks) / (100 * n_days_active), 0) / 100 AS avg_daily_revenue,
       avg_unit_price
FROM sold
JOIN (SELECT stock_code, avg(unit_price) AS avg_unit_price FROM sold GROUP BY stock_code)
     USING (stock_code)
GROUP BY stock_code, description, avg_unit_price
