-- uses: sold
SELECT stock_code, count(*)::INT AS n_active_months,
       CASE WHEN count(*) < 3 THEN 0 ELSE regr_slope(ticks, position) / avg(ticks) END
           AS monthly_revenue_trend
FROM (
    SELECT stock_code, sum(ticks) AS ticks,
           row_number() OVER (PARTITION BY stock_code ORDER BY year, month) AS position
    FROM sold GROUP BY stock_code, year, month
)
GROUP BY stock_code
