SELECT sent_at::DATE AS sent_date, count(*) AS n_messages,
       count(*) FILTER (invoice ILIKE 'c%') AS n_cancelled,
       count(*) FILTER (quantity < 1) AS n_bad_quantity,
       count(*) FILTER (unit_price < 0.01) AS n_bad_price,
       count(*) FILTER (invoice IS NULL OR stock_code IS NULL OR description IS NULL
                        OR quantity IS NULL OR invoice_ts IS NULL OR unit_price IS NULL)
           AS n_incomplete,
       count(*) - count(customer_id) AS n_no_customer,
       count(*) FILTER (sent_at > invoice_ts + INTERVAL 24 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM invoice_feed) GROUP BY sent_date
