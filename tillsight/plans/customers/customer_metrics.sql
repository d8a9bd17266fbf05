-- uses: sold
SELECT customer_id, sum(ticks) / 1e4 AS total_revenue, count(DISTINCT invoice) AS n_orders,
       count(DISTINCT stock_code) AS n_products,
       min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase,
       round_even(sum(ticks) / (100 * n_orders), 0) / 100 AS avg_order_value,
       date_sub('day', first_purchase, last_purchase)::INT AS customer_lifespan_days
FROM sold WHERE customer_id <> 'UNKNOWN' GROUP BY customer_id
