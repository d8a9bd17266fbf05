-- uses: sold
SELECT date, sum(ticks) / 1e4 AS revenue, count(DISTINCT invoice) AS orders FROM sold GROUP BY date
