-- uses: sold
SELECT *, avg(growth_mom) OVER () AS mean_growth_mom
FROM (
    SELECT year_month, sum(ticks) / 1e4 AS revenue, count(DISTINCT invoice) AS orders,
           100 * (sum(ticks) / lag(sum(ticks)) OVER (ORDER BY year_month) - 1) AS growth_mom
    FROM (SELECT *, strftime(date, '%Y-%m') AS year_month FROM sold) GROUP BY year_month
)
