-- uses: sold
SELECT hour, sum(ticks) / 1e4 AS total_revenue,
       count(DISTINCT invoice) AS n_orders, avg(ticks) / 1e4 AS avg_line_revenue,
       round_even(round(1000 * avg(ticks) / avg(avg(ticks)) OVER (), 9), 0) / 10 AS index_vs_avg
FROM sold GROUP BY hour
