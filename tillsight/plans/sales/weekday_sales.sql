-- uses: sold
SELECT day_of_week, day_name, sum(ticks) / 1e4 AS revenue, count(DISTINCT invoice) AS orders
FROM sold GROUP BY ALL
