-- uses: stream_clean_transactions
SELECT customer_id, max(invoice_ts) AS last_purchase,
       date_sub('day', last_purchase, max(last_purchase) OVER () + INTERVAL 24 HOUR)::INT
           AS recency_days,
       count(DISTINCT invoice) AS frequency, sum(revenue)::DOUBLE AS monetary
FROM stream_clean_transactions WHERE customer_id <> 'UNKNOWN' GROUP BY customer_id
