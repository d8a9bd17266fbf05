-- uses: customer_metrics
SELECT customer_id, last_purchase,
       date_sub('day', last_purchase, max(last_purchase) OVER () + INTERVAL 24 HOUR)::INT
           AS recency_days,
       n_orders AS frequency, total_revenue AS monetary
FROM customer_metrics
