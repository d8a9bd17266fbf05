-- uses: sold
SELECT country, sum(ticks) / 1e4 AS revenue, count(DISTINCT invoice) AS orders,
       count(DISTINCT customer_id) AS customers,
       round_even(10000 * sum(ticks) / sum(sum(ticks)) OVER (), 0) / 100 AS revenue_pct
FROM sold WHERE country IS NOT NULL GROUP BY country
