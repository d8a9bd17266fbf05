-- uses: sold
WITH known AS (
    SELECT *, date_trunc('month', date) AS period,
           min(date_trunc('month', date)) OVER (PARTITION BY customer_id) AS cohort
    FROM sold WHERE customer_id <> 'UNKNOWN'
), cells AS (
    SELECT cohort, period, count(DISTINCT customer_id) AS active_customers,
           count(DISTINCT invoice) AS orders, sum(ticks) AS ticks
    FROM known GROUP BY cohort, period
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(period, '%Y-%m') AS year_month,
       date_diff('month', cohort, period)::INT AS months_since, cohort_size, active_customers,
       orders, ticks / 1e4 AS revenue, 100 * active_customers / cohort_size AS retention_pct,
       sum(ticks) OVER (PARTITION BY cohort ORDER BY period) / 1e4 / cohort_size
           AS cumulative_revenue_per_customer
FROM cells
JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM known GROUP BY cohort)
USING (cohort)
