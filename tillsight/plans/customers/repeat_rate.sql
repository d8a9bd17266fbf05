-- uses: customer_metrics
SELECT count(*) AS total_customers, count(*) FILTER (n_orders > 1) AS repeat_customers,
       count(*) FILTER (n_orders = 1) AS one_time_customers,
       coalesce(round_even(10000 * repeat_customers / nullif(total_customers, 0), 0) / 100, 0)
           AS repeat_rate_pct
FROM customer_metrics
